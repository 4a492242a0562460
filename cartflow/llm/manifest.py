"""A manifest that proves every row of a dataset: a Merkle tree over all rows, by group.

Rows of one group are numbered in the order of their keys, and the numbers are
read as digits to the base BLOCK. Grouping away the last digit nests up to
BLOCK nodes in one row and leaves the block's own node; this is repeated until
one node is left for each group, and then over the groups. On the way back each
block explodes into its nodes again, every one with the siblings that lead from
it to the root. A block meets its own way up in the same grouping that nests
its nodes, so proofs need no join, and no task holds more than a block.

Whoever keeps the root can check any row alone: ``folded`` with the row's
digest and its proof gives the root again, unless something was changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels of the tree that are folded within one block, and nodes in a block.
LEVELS = 10
BLOCK = 1 << LEVELS

_PATH = "array<struct<left:string,right:string>>"


def digest(*values: Column | str) -> Column:
    """SHA-256 of the values in order, in lower-case hex: ``-`` for a null, else the length in bytes, ``:`` and the value as text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a row's digest gives together with its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's level to the root's and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(rows: DataFrame) -> DataFrame:
    """Puts ``rank``, counted from 0 within each ``group``, and the group's ``size`` in place of ``order``.

    Rows are sorted over many partitions, where equal ones may be split too. A
    row's number is its place in its partition, plus what earlier partitions
    hold of its group; that table has about a row for each partition.
    """
    by = ["group", "order", "_row"]
    placed = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by).drop("_row")
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)).checkpoint()
    runs = placed.groupBy("group", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("group").alias("_group"), F.col("_part").alias("_run"), (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("size"))
    found = placed.join(runs, placed["group"].eqNullSafe(runs["_group"]) & (placed["_part"] == runs["_run"]))
    return found.withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_group", "_run", "_shift", "order").checkpoint()


def _levels(nodes: Column, size: Column) -> Column:
    """All levels of a block, from its ``nodes`` up: LEVELS more in a group of over BLOCK nodes, else up to the single one."""
    pairs = lambda level: F.transform(F.sequence(F.lit(0), F.size(level) - 1, F.lit(2)), lambda i: F.sha2(F.concat(F.get(level, i), F.coalesce(F.get(level, i + 1), F.lit(""))), 256))
    height = F.when(size > 1, F.least(F.lit(LEVELS), F.length(F.bin(size - 1)))).otherwise(0)
    steps = F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height)
    return F.aggregate(steps, F.array(nodes), lambda done, _: F.concat(done, F.array(pairs(F.element_at(done, -1)))))


def _nested(nodes: DataFrame, *more: Column) -> DataFrame:
    """One row for each block of nodes, with the nodes in order."""
    by_block = nodes.groupBy("group", F.shiftright("rank", LEVELS).alias("rank"))
    return by_block.agg(F.sort_array(F.collect_list("node")).alias("nodes"), F.max("size").alias("size"), *more)


def _as_nodes(rows: DataFrame) -> DataFrame:
    """Rows as nodes: the last digit of the rank, the hash, and all other columns."""
    others = [c for c in rows.columns if c not in ("group", "size", "hash")]
    place = (F.col("rank") % BLOCK).cast("int").alias("place")
    return rows.select("group", "rank", "size", F.struct(place, "hash", F.struct(*others).alias("row")).alias("node"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the roots of their blocks and so on, until one is left for each group."""
    tiers, root = [nodes], F.element_at(_levels(F.col("nodes")["hash"], F.col("size")), -1)[0]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = _nested(_as_nodes(tiers[-1].select("group", "rank", "size", "hash")))
        tiers.append(blocks.select("group", "rank", F.ceil(F.col("size") / BLOCK).alias("size"), root.alias("hash")).checkpoint())
    return tiers


def _siblings(levels: Column, node: Column) -> Column:
    """What stands beside a node and the nodes above it in their block, level by level."""

    def beside(level: Column, i: Column) -> Column:
        at = F.call_function("shiftright", node["place"], i)
        odd = at % 2 == 1
        side = lambda here, j: F.when(here, F.coalesce(F.get(level, j), F.lit(""))).otherwise("")
        return F.struct(side(odd, at - 1).alias("left"), side(~odd, at + 1).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _way(path: Column, subroot: Column, root: Column) -> Column:
    return F.struct(path.alias("path"), subroot.alias("subroot"), root.alias("root"))


def _ways_up(tiers: list[DataFrame], up: DataFrame) -> DataFrame:
    """The nodes of the lowest tier with ``up``, the way from each to the root, given that of the highest tier's nodes."""
    for tier in tiers[-2::-1]:
        above = up.select("group", F.shiftleft("rank", LEVELS).alias("rank"), "up")
        blocks = _nested(_as_nodes(tier).unionByName(above, allowMissingColumns=True), F.first("up", ignorenulls=True).alias("up"))
        on = lambda levels: F.transform("nodes", lambda n: F.struct(n["hash"].alias("hash"), n["row"].alias("row"), F.concat(_siblings(levels, n), F.col("up")["path"]).alias("path")))
        # Handed over in an array of one, the levels are worked out once for each block and not for each node.
        opened = F.flatten(F.transform(F.array(_levels(F.col("nodes")["hash"], F.col("size"))), on))
        found = blocks.select("group", "up", F.explode(opened).alias("n"))
        up = found.select("group", "n.hash", "n.row.*", _way(F.col("n.path"), F.col("up.subroot"), F.col("up.root")).alias("up"))
    return up


def prove_rows(rows: DataFrame, leaf: Column, group_col: str, order_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """For every row ``order_col`` and the columns in ``keep``, its ``leaf``, its group's ``subroot``, the ``root`` and its ``proof``.

    Leaves of one group ascend by ``order_col``, null first; every two
    neighbours become their parent, a last one alone too, until one is left:
    the subroot. The subroots, by group with null first, give the root in the
    same way. ``proof`` holds the siblings on each level, ``left`` or ``right``
    of the way up, empty where there is none. Repeated rows are leaves of their
    own. A table without rows has no proofs.
    """
    kept = {f"kept_{i}": c for i, c in enumerate([order_col, *keep])}
    leaves = rows.select(F.col(group_col).alias("group"), F.col(order_col).alias("order"), leaf.alias("hash"), *[F.col(c).alias(k) for k, c in kept.items()])
    tiers = _tiers(_numbered(leaves.checkpoint()))
    tops = _tiers(_numbered(tiers[-1].select(F.lit(0).alias("group"), F.col("group").alias("order"), "hash", F.col("group").alias("name"))))
    nothing = F.lit(None).cast("string")
    root = tops[-1].select("group", "rank", _way(F.array().cast(_PATH), nothing, F.col("hash")).alias("up"))
    groups = _ways_up(tops, root).select(F.col("name").alias("group"), F.lit(0).cast("long").alias("rank"), _way(F.col("up.path"), F.col("hash"), F.col("up.root")).alias("up"))
    found = _ways_up(tiers, groups)
    return found.select(*[F.col(k).alias(c) for k, c in kept.items()], F.col("hash").alias("leaf"), "up.subroot", "up.root", F.col("up.path").alias("proof"))
