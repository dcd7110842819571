"""Sums over label sequences, gradients and token attribution against plain enumeration."""

from __future__ import annotations

from itertools import product

import numpy as np

from touchline.llm import line_quality, token_counts


def test_line_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 2, 5, 7])
    pull, steps = rng.normal(size=(4, 7)) * 2, rng.normal(size=(2, 2))
    good, expected = line_quality.marginals(pull, steps, lengths)
    seen = np.zeros((2, 2))
    for row, n in enumerate(lengths):
        labellings = np.array(list(product((0, 1), repeat=int(n))))
        pairs = [[(a, b) for a, b in zip(labels[:-1], labels[1:])] for labels in labellings]
        weight = np.exp(labellings @ pull[row, :n] + [sum(steps[p] for p in each) for each in pairs])
        weight /= weight.sum()
        np.testing.assert_allclose(good[row, :n], weight @ labellings, rtol=1e-9)
        for w, each in zip(weight, pairs):
            for p in each:
                seen[p] += w
    np.testing.assert_allclose(expected, seen, rtol=1e-9)


def _owner(starts: list[int], begin: int, end: int) -> int:
    """The section with most of the token's characters, the first of equals; an empty token stays where it begins."""
    inside = [sum(s <= c and (k + 1 == len(starts) or c < starts[k + 1]) for c in range(begin, end)) for k, s in enumerate(starts)]
    return inside.index(max(inside)) if begin < end else max(k for k, s in enumerate(starts) if s <= begin)


def test_tokens_belong_to_the_section_with_most_of_them():
    rng = np.random.default_rng(1)
    for _ in range(500):
        length = int(rng.integers(1, 30))
        starts = [0, *sorted(set(rng.integers(1, length + 1, rng.integers(0, 8)).tolist()) - {length})]
        # Several tokens may end at one character, as the bytes of one character can be tokens of their own.
        ends = np.sort(np.append(rng.integers(0, length + 1, rng.integers(0, 12)), length))
        expected = [0] * len(starts)
        for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            expected[_owner(starts, begin, end)] += 1
        assert token_counts.attribute(np.array(starts), ends).tolist() == expected
