"""Slow, plain versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


def base_spans(text: str | None) -> list[tuple[int, int, int]]:
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def shingles(text: str | None, size: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in texts}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in texts if sets[i])
    for n, a in enumerate(ids):
        for b in ids[:n]:
            x, y = sets[a], sets[b]
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    high, low = sorted((top(a), top(b)), reverse=True)
                    root[high] = low
    return {i: top(i) for i in texts}


def without_repeats(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, str]]:
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - size + 1):
            if first[tuple(own[k : k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


def runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing the words with themselves at each distance."""
    codes: dict = {}
    own, found = np.array([codes.setdefault(w, len(codes)) for w in words]), {}
    for period in range(1, len(words) // 2 + 1):
        same = np.diff(np.pad((own[period:] == own[:-period]).astype(int), 1)).nonzero()[0].reshape(-1, 2)
        for start, end in same.tolist():
            length = end - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def without_recurring(texts: list[str | None], size: int) -> list[tuple[int, int, int, bytes]]:
    """(bytes, removed, stretches, rest) of each text without the strings that occur twice or more."""
    own = [(t or "").encode() for t in texts]
    often = Counter(t[k : k + size] for t in own for k in range(len(t) - size + 1))
    out = []
    for text in own:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - size + 1):
            if often[text[k : k + size]] > 1:
                gone[k : k + size] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def merkle(groups: list[list[str]], fanout: int = 16) -> tuple[list[list[str]], str]:
    """The digests that lead from each leaf to the root, beside each leaf's own path, joined; and the root."""

    def levels(nodes: list[str]) -> list[list[str]]:
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([sha("".join(out[-1][i : i + fanout])) for i in range(0, len(out[-1]), fanout)])
        return out

    def beside(tree: list[list[str]], place: int) -> str:
        found = ""
        for nodes in tree[:-1]:
            first = place - place % fanout
            found += "".join(n for k, n in enumerate(nodes[first : first + fanout], first) if k != place)
            place //= fanout
        return found

    trees = [levels(leaves) for leaves in groups]
    top = levels([tree[-1][0] for tree in trees])
    return [[beside(t, i) + beside(top, g) for i in range(len(t[0]))] for g, t in enumerate(trees)], top[-1][0]
