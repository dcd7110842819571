"""Benchmark questions inside training texts, also with other numbers and names.

Texts are compared as templates:

1. **Canonical words.** Letters are lower-cased and outer punctuation goes.
   Numbers, units and names (capitalised words inside a sentence) become a
   placeholder of their type; what stood there is the slot's value. A run of
   name words is one name, so "Mary Ann" can stand for "Anna".
2. **Template windows.** Eight consecutive canonical words, at least half of
   them literal, are hashed and joined with the windows of the benchmark.
3. **Whole windows.** A question with one such window or none is also a window
   over its whole length, word for word. If only the length of its names made
   it too short for a template window, its whole template is one as well.
4. **Slot consistency.** Windows that line up with the same question are taken
   together, also where added or dropped words shift the rest of the line. If
   each value of the question is replaced by one and the same value everywhere,
   the text holds the question, re-parameterised or verbatim; if not, it only
   has a similar form.

The benchmark's window hashes go to all executors while they are few, so that
windows without a partner are dropped where they arise; beyond that bound the
join alone decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import MULTIPLIER, batch, mixed, raw_texts, small_batches, window_hashes
from touchline.session import cut_lineage

WIDTH = 8
#: Share of a question's windows, in per cent, that must be found in line.
LEAST_SHARE = 50
#: Benchmark windows sent to all executors at most (8 bytes each).
BROADCAST_WINDOWS = 4_000_000

UNITS = frozenset(
    b"% mm cm m km in ft yd mi mg g kg lb oz t ml l gal s sec min h hr hrs day days week weeks month months year years "
    b"hour hours minute minutes second seconds mph kmh w kw kwh v a c f k usd eur gbp dollars euros cents percent "
    b"meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres degrees".split()
)
NUMBER = re.compile(rb"[-+$]?\d[\d.,:/]*%?")
OUTER = b""" "'.,;:!?()[]{}<>*_-"""
LITERAL, NAMELIKE, NUM, UNIT = range(4)
NAME_HASH, NUM_HASH, UNIT_HASH = (np.uint64(xxhash.xxh3_64_intdigest(p)) for p in (b"<name>", b"<number>", b"<unit>"))


class CanonicalWords(dict):
    """Each word's hash, with its type in the two lowest bits and the end of a sentence in the third."""

    def __missing__(self, word: bytes) -> int:
        core = word.strip(OUTER) or word
        low = core.lower()
        if NUMBER.fullmatch(core):
            kind = NUM
        elif low in UNITS:
            kind = UNIT
        else:
            kind = NAMELIKE if core.decode(errors="replace")[:1].isupper() else LITERAL
        ends = word.rstrip(b"\"')]")[-1:] in (b".", b"!", b"?", b":")
        value = self[word] = (xxhash.xxh3_64_intdigest(low.decode(errors="replace").lower()) & ~7) | ends << 2 | kind
        return value


_WORDS = CanonicalWords()
_WINDOWS = pa.schema(
    [("id", pa.int64()), ("place", pa.int32()), ("template", pa.int64()), ("n_windows", pa.int32()),
     ("slots", pa.list_(pa.int64())), ("width", pa.int32()), ("literal", pa.bool_())]
)


def template(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Canonical word hashes, the values that stood there, which of them are slots, and the hash of every single word."""
    words = text.split()
    if len(_WORDS) > 400_000:
        _WORDS.clear()
    coded = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    kind = coded & np.uint64(3)
    value = single = coded & ~np.uint64(7)
    inside = np.zeros(len(words), bool)
    inside[1:] = (coded[:-1] & np.uint64(4)) == 0
    name = (kind == NAMELIKE) & inside
    canonical = np.select([name, kind == NUM, kind == UNIT], [NAME_HASH, NUM_HASH, UNIT_HASH], value)
    slot = name | (kind >= NUM)
    first = np.ones(len(words), bool)
    first[1:] = ~(name[1:] & name[:-1])
    if not first.all():
        starts = np.flatnonzero(first)
        offset = np.arange(len(words)) - starts[np.cumsum(first) - 1]
        value = np.add.reduceat(value * (2 * offset + 1).astype(np.uint64), starts)
        canonical, slot = canonical[starts], slot[starts]
    return canonical, value, slot, single


def _whole(hashes: np.ndarray, width: int, literal: bool) -> np.ndarray:
    """Hashes of windows as wide as a whole question; they differ from those of other widths and of templates."""
    return mixed(window_hashes(hashes, width) + MULTIPLIER * np.uint64(2 * width + literal))


def _windows(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None, widths: list[tuple[int, bool]] | None
) -> Iterator[pa.RecordBatch]:
    """Template windows of each text; only those in the sorted array ``wanted`` if there is one.

    ``widths`` are the (width, literal) of whole windows to look for. Without
    it the texts are questions, and those with less than two template windows
    give their own whole windows.
    """
    for part in batches:
        out: dict[str, list] = {f.name: [] for f in _WINDOWS}

        def add(key: int, place: int, hashed: np.uint64, total: int, slots: np.ndarray, width: int = 0, literal: bool = False) -> None:
            for name, x in zip(out, (key, place, int(hashed.view(np.int64)), total, slots.view(np.int64), width, literal)):
                out[name].append(x)

        for key, text in zip(part.column(0).to_pylist(), raw_texts(part.column(1))):
            canonical, value, slot, single = template(text)
            hashes = window_hashes(canonical, WIDTH)
            so_far = np.append(0, np.cumsum(slot))
            usable = so_far[WIDTH:] - so_far[:-WIDTH] <= WIDTH // 2
            total = int(usable.sum())
            own = widths or []
            if widths is None and len(single):
                # A name at either end may run on in a document, so its value is kept apart from the same name inside.
                edge = [k for k in {1, len(canonical) - 1} if k < len(canonical) and canonical[k] == NAME_HASH]
                value = value.copy()
                value[edge] |= np.uint64(1)
                if total < 2:
                    own = [(len(single), True)]
                if len(canonical) < WIDTH <= len(single) and int((~slot).sum()) >= WIDTH // 2:
                    own.append((len(canonical), False))
            for width, literal in own:
                whole = _whole(single if literal else canonical, width, literal)
                if wanted is not None and len(whole):
                    at = np.minimum(np.searchsorted(wanted, whole), len(wanted) - 1)
                    places = np.flatnonzero(wanted[at] == whole)
                else:
                    places = np.arange(len(whole))
                if literal:
                    places = places[np.unique(whole[places], return_index=True)[1]]
                for place in places.tolist():
                    span = slice(place, place + width)
                    add(key, place, whole[place], 1, value[:0] if literal else value[span][slot[span]], width, literal)
            if wanted is not None:
                at = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
                usable &= wanted[at] == hashes if len(wanted) else False
            for place in np.flatnonzero(usable).tolist():
                # Literal words are equal in equal templates; only the slots' values need comparing.
                span = slice(place, place + WIDTH)
                add(key, place, hashes[place], total, value[span][slot[span]])
        yield batch(out, _WINDOWS)


def template_windows(
    texts: DataFrame, wanted: np.ndarray | None = None, widths: list[tuple[int, bool]] | None = None
) -> DataFrame:
    return texts.mapInArrow(
        lambda part: _windows(part, wanted, widths),
        "id long, place int, template long, n_windows int, slots array<long>, width int, literal boolean",
    )


_LEAKS = pa.schema([("id", pa.int64()), ("item", pa.int64()), ("share", pa.int64()), ("verbatim", pa.bool_())])


def _leaks(batches: Iterator[pa.RecordBatch], least_share: int) -> Iterator[pa.RecordBatch]:
    """The documents and questions whose lines, taken together, hold enough windows with consistent values."""
    for part in batches:
        out: dict[str, list] = {f.name: [] for f in _LEAKS}
        for row in part.to_pylist():
            lines = []
            for line in row["lines"]:
                pairs = {(tuple(p["item_slots"]), tuple(p["slots"])) for p in line["replaced"]}
                values = {pair for item, own in pairs for pair in zip(item, own)}
                if len(values) == len({item for item, _ in values}):
                    lines.append((line["shift"], set(line["places"]), dict(values)))
            share, verbatim = aligned(sorted(lines, key=itemgetter(0)), row["item_windows"], least_share)
            if share >= least_share:
                for name, x in zip(out, (row["id"], row["item"], share, verbatim)):
                    out[name].append(x)
        yield batch(out, _LEAKS)


def aligned(lines: list[tuple[int, set, dict]], n_windows: int, least_share: int) -> tuple[int, bool]:
    """Best share of a question's windows in neighbouring lines, and whether enough of them hold its own values.

    ``lines`` are (shift, places in the question, its values and what stands
    for them), by shift. Each line in turn is joined by those less than the
    question's length away that add windows and don't contradict the values so
    far, the longest first.
    """
    best, verbatim = 0, False
    reach = n_windows + WIDTH
    shifts = [shift for shift, *_ in lines]
    for shift, places, values in lines:
        near = lines[bisect_right(shifts, shift - reach) : bisect_left(shifts, shift + reach)]
        if 100 * sum(len(more) for _, more, _ in near) < least_share * n_windows:
            continue
        places, values = set(places), dict(values)
        near.sort(key=lambda line: (any(a & ~1 != b for a, b in line[2].items()), -len(line[1]), abs(line[0] - shift)))
        for step in [(shift, places, values), *near]:
            if step[1] <= places and step[1] is not places:
                continue
            if all(values.get(a, b) == b for a, b in step[2].items()):
                places |= step[1]
                values |= step[2]
                share = 100 * len(places) // n_windows
                best = max(best, share)
                verbatim |= share >= least_share and all(a & ~1 == b for a, b in values.items())
    return best, verbatim


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    least_share: int = LEAST_SHARE,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``id_col``, ``item_col``, ``share`` (per cent of the item's
    template windows found in line) and ``verbatim`` (false if slots have
    other values). An item too short for a template, or with too few literal
    words, is only found word for word; a blank one never. Null texts and rows without an id match nothing;
    repeated rows give one pair; an empty table on either side gives none.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = cut_lineage(template_windows(items.where("id is not null and text is not null").distinct()))
    distinct = items.select("template").distinct()
    wanted = None
    if distinct.count() <= BROADCAST_WINDOWS:
        wanted = np.sort(np.array([row[0] for row in distinct.collect()], np.int64).view(np.uint64))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    widths = [tuple(row) for row in items.where("width > 0").select("width", "literal").distinct().collect()]
    found = template_windows(texts.where("id is not null and text is not null"), wanted, widths)

    item = items.select(
        "template",
        F.col("id").alias("item"),
        F.col("place").alias("item_place"),
        F.col("n_windows").alias("item_windows"),
        F.col("slots").alias("item_slots"),
    )
    in_line = (
        found.join(item, "template")
        .withColumn("shift", F.col("place") - F.col("item_place"))
        .groupBy("id", "item", "shift")
        .agg(
            F.collect_set("item_place").alias("places"),
            F.first("item_windows").alias("item_windows"),
            F.collect_set(F.struct("item_slots", "slots")).alias("replaced"),
        )
    )
    lines = in_line.groupBy("id", "item").agg(
        F.first("item_windows").alias("item_windows"), F.collect_list(F.struct("shift", "places", "replaced")).alias("lines")
    )
    enough = F.size(F.array_distinct(F.flatten("lines.places"))) * 100 >= least_share * F.col("item_windows")
    leaks = lines.where(enough).mapInArrow(
        lambda part: _leaks(part, least_share), "id long, item long, share long, verbatim boolean"
    )
    return leaks.toDF(id_col, item_col, "share", "verbatim")
