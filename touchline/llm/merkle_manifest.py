"""A Merkle tree over a table, so that any row can later be checked against one digest.

Each row is a leaf: the SHA-256 of its values. The leaves of a group, in
order, are hashed in runs of 16 until one digest is left, and the groups'
digests likewise, up to the root. A row's *proof* lists the digests beside it
on every level; whoever holds the row, its proof and the root can check the row
without the table.

The upper levels are built by a butterfly exchange between blocks of 256
consecutive leaves. In each round, 16 neighbouring subtrees swap their digests:
a block meets one block of each of the other subtrees, at the same place
within it, and hashes the parent for itself. After the last round every block
holds the root and all digests its proofs need. So no task ever holds a level
of the tree, and nothing is handed down from the root. Where a subtree has
fewer blocks than its neighbours, its blocks take part several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import cut_lineage

FANOUT = 16
#: Levels of the tree inside one block of ``FANOUT ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 2
BLOCK = FANOUT**BLOCK_LEVELS
#: Row counts of partitions are sent to every executor up to this many; beyond it, they are joined by key.
SMALL_TABLE = 100_000


def digest(*values: str | Column) -> Column:
    """SHA-256, as hex text, of the values' lengths in bytes and texts; a null is a dash."""

    def framed(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def fold(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that follows from a leaf and its proof; another root than the table's means another row."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def _tally(placed: DataFrame) -> DataFrame:
    """For each part of a group that lies in one partition: the group's figures and the rows before the part.

    ``number`` counts the groups in order. Partitions are in order as well,
    so it follows from the groups that start in earlier partitions.
    """
    parts = placed.groupBy("part", "known", "name").agg(F.count("*").alias("rows"), F.min("mark").alias("first_mark"))
    own = Window.partitionBy("known", "name")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({
        "before": F.coalesce(F.sum("rows").over(earlier), F.lit(0)),
        "size": F.sum("rows").over(own),
        "opens": (F.min("part").over(own) == F.col("part")).cast("long"),
    })
    opened = parts.groupBy("part").agg(F.sum("opens").alias("opened"))
    opened = opened.select("part", (F.sum("opened").over(Window.orderBy("part")) - F.col("opened")).alias("groups_before"))
    inside = Window.partitionBy("part").orderBy("known", "name")
    numbered = parts.join(opened, "part").withColumn("number", F.col("groups_before") + F.sum("opens").over(inside) - 1)
    return numbered.select("part", "known", "name", "first_mark", "before", "size", "number")


def _lanes(groups: DataFrame, levels: int) -> DataFrame:
    """Where the blocks of each group stand in the rounds between groups.

    ``lanes`` has for each level: ``start``, the blocks before the group's own
    in their subtree; ``width``, the subtree's blocks; and ``span``, the blocks
    of the widest subtree that it meets.
    """
    groups = groups.withColumns({"start": F.lit(0).cast("long"), "lanes": F.expr("cast(array() as array<struct<start: long, width: long, span: long>>)")})
    trees = groups.select(F.col("number").alias("tree"), F.col("blocks").alias("width"))
    for level in range(levels):
        run = Window.partitionBy(F.expr(f"tree div {FANOUT}"))
        trees = trees.withColumns({
            "span": F.max("width").over(run),
            "shift": F.coalesce(F.sum("width").over(run.orderBy("tree").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        })
        met = groups.withColumn("tree", F.expr(f"number div {FANOUT**level}")).join(trees, "tree")
        groups = met.select(
            "number", "blocks", (F.col("start") + F.col("shift")).alias("start"),
            F.concat("lanes", F.array(F.struct("start", "width", "span"))).alias("lanes"),
        )
        trees = trees.groupBy(F.expr(f"tree div {FANOUT}").alias("tree")).agg(F.sum("width").alias("width"))
    return groups.select("number", "lanes")


def _hashed_runs(nodes: str) -> str:
    """SQL: the parents of an array of digests."""
    return (
        f"transform(sequence(0, (size({nodes}) - 1) div {FANOUT}), "
        f"i -> sha2(array_join(slice({nodes}, i * {FANOUT} + 1, {FANOUT}), ''), 256))"
    )


def _beside(nodes: str, place: str) -> str:
    """SQL: the digests before and after one place in its run."""
    first = f"({place} div {FANOUT}) * {FANOUT}"
    return (
        f"named_struct('before', array_join(slice({nodes}, {first} + 1, {place} - {first}), ''), "
        f"'after', array_join(slice({nodes}, {place} + 2, {first} + {FANOUT} - 1 - {place}), ''))"
    )


def _swap(blocks: DataFrame, run: str, tree: str, lane: str, width: str, span: str, active: str) -> DataFrame:
    """One round: every block gets the digests of the trees beside its own and hashes their parent.

    A block at place ``lane`` of its tree also answers for the places
    ``lane + width``, ``lane + 2 * width`` and so on, up to ``span``. Blocks for
    which ``active`` is false meet nobody and keep their digest.
    """
    columns = blocks.columns
    sent = blocks.selectExpr(
        f"if({active}, {run}, null) AS run", f"if({active}, null, struct(number, block)) AS own", f"{tree} AS tree",
        "top", "struct(*) AS state", f"explode(if({active}, sequence({lane}, {span} - 1, {width}), array({lane}))) AS at",
        f"{lane} AS lane",
    ).selectExpr("run", "own", "at", "struct(tree, top, if(at = lane, state, null) AS state) AS member")
    met = sent.groupBy("run", "own", "at").agg(F.sort_array(F.collect_list("member")).alias("members"))
    back = met.selectExpr("run", "members", "explode(filter(members, m -> m.state is not null)) AS mine")
    beside = [f"array_join(transform(filter(members, m -> m.tree {side} mine.tree), m -> m.top), '')" for side in "<>"]
    proof = f"concat(mine.state.upper, array(named_struct('before', {beside[0]}, 'after', {beside[1]})))"
    new = {
        "top": "if(run is null, mine.top, sha2(array_join(transform(members, m -> m.top), ''), 256))",
        "upper": f"if(run is null, mine.state.upper, {proof})",
    }
    return back.selectExpr(*[f"{new.get(c, f'mine.state.{c}')} AS {c}" for c in columns])


def _levels(nodes: int) -> int:
    """How often ``nodes`` digests are hashed in runs until one is left."""
    count = 0
    while nodes > 1:
        nodes, count = -(-nodes // FANOUT), count + 1
    return count


def with_proofs(leaves: DataFrame, *, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds the rows' digests. The leaves of each ``group`` ascend by
    ``order`` (nulls first; rows with equal ``order`` by digest, so that the
    tree doesn't depend on how the table is stored). Groups ascend bytewise, a
    null group first. ``subroot`` is the digest of the row's group, ``root`` that
    of the table. ``proof`` has for each level, from the leaf up, the joined
    digests ``before`` and ``after`` the row's own; ``fold`` checks it. Other
    columns stay as they are, but for columns with these three names, which are
    replaced. An empty table gives an empty result.
    """
    kept = [F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(
        F.col(group).isNotNull().alias("known"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("name"),
        F.col(order).alias("rank"), F.col(leaf).alias("leaf"), F.struct(*kept).alias("row"),
    )
    # Range bounds come from a sample, which would read and hash everything twice.
    rows = cut_lineage(rows)
    keys = ["known", "name", "rank", "leaf"]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("mark", F.monotonically_increasing_id())
    placed = cut_lineage(placed.select("known", "name", "leaf", "row", "mark", F.shiftright("mark", 33).alias("part")))
    tally = cut_lineage(_tally(placed))
    parts, last_group, largest = tally.agg(F.count("*"), F.max("number"), F.max("size")).first()
    inner, outer = _levels(-(-(largest or 0) // BLOCK)), _levels((-1 if last_group is None else last_group) + 1)
    groups = tally.where("before = 0").selectExpr("number", f"(size - 1) div {BLOCK} + 1 AS blocks")
    tally = tally.join(_lanes(groups, outer), "number")
    located = placed.join(F.broadcast(tally) if parts <= SMALL_TABLE else tally, ["part", "known", "name"])
    blocks = cut_lineage(_blocks(located))

    state = blocks.selectExpr(
        "number", "block", f"(size - 1) div {BLOCK} + 1 AS blocks", "lanes", f"level{BLOCK_LEVELS}[0] AS top",
        "cast(array() as array<struct<before: string, after: string>>) AS upper",
    )
    for level in range(inner):
        trees, tree = FANOUT**level, f"(block div {FANOUT**level})"
        width, span = (f"least({trees}, blocks - {first} * {trees})" for first in (tree, f"({tree} div {FANOUT}) * {FANOUT}"))
        state = _swap(state, f"struct(number, {tree} div {FANOUT} AS place)", tree, f"block % {trees}", width, span, f"blocks > {trees}")
    state = state.withColumn("subroot", F.col("top"))
    for level in range(outer):
        tree, lane = f"(number div {FANOUT**level})", f"lanes[{level}]"
        run = f"struct(-1L AS number, {tree} div {FANOUT} AS place)"
        state = _swap(state, run, tree, f"({lane}.start + block)", f"{lane}.width", f"{lane}.span", "true")

    inside = [
        f"if(size > {FANOUT**k}, array({_beside(f'level{k}', f'(i div {FANOUT**k})')}), array())" for k in range(BLOCK_LEVELS)
    ]
    tops = state.select("number", "block", "subroot", F.col("top").alias("root"), "upper")
    return (
        blocks.join(tops, ["number", "block"])
        .selectExpr("subroot", "root", f"explode(transform(items, (x, i) -> struct(x.row AS row, concat({', '.join(inside)}, upper) AS proof))) AS found")
        .select("found.row.*", "subroot", "root", "found.proof")
    )


def _blocks(located: DataFrame) -> DataFrame:
    """The leaves in blocks, with the digests of each level inside the block."""
    place = "before + mark - first_mark"
    blocks = (
        located.selectExpr("number", f"({place}) div {BLOCK} AS block", "size", "lanes", f"struct({place} AS place, leaf, row) AS item")
        .groupBy("number", "block")
        .agg(F.collect_list("item").alias("items"), F.first("size").alias("size"), F.first("lanes").alias("lanes"))
        .withColumn("items", F.expr("array_sort(items, (a, b) -> cast(sign(a.place - b.place) AS int))"))
        .withColumn("level0", F.expr("transform(items, x -> x.leaf)"))
    )
    for k in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", F.expr(f"if(size > {FANOUT**k}, {_hashed_runs(f'level{k}')}, level{k})"))
    return blocks
