"""Merkle manifest of a dataset: proofs that each row belongs to it, made a block of leaves at a time.

Rows of a group form a tree: from its leaves up, every three neighbours are hashed into their
parent until one node, the group's subroot, is left. The subroots form a tree of the same kind,
whose top is the root of the dataset. A digest is the lower-case hexadecimal SHA-256 of a text, and
a parent's text is that of its children's digests in a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

#: Children of a node, and levels of a tree that one task hashes in one go.
RUN, LEVELS = 3, 7
BLOCK = RUN**LEVELS

NODES = "tree string, level int, place long, width long, hash string"
PROOF = StructType([StructField("before", StringType()), StructField("after", StringType())])
#: Name of the tree of subroots; those of groups start with another character.
TOP = ""


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: its values in order, each as its size in UTF-8 bytes, a colon and the value; ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """Digest of all siblings of a proof, from the leaf's up to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _parents(hashes: Sequence[str]) -> list[str]:
    return [_hash("".join(hashes[i : i + RUN])) for i in range(0, len(hashes), RUN)]


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add place and width: a row's number in its tree, from 0 in ``order``, and the tree's rows.

    A tree is cut into ranges of rows, so one with most of the rows is spread over many tasks.
    """
    keys = [F.asc_nulls_first(c) for c in ("tree", *order)]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)).checkpoint()
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.col("first") - F.coalesce(F.sum("rows").over(before), F.lit(0))
    parts = parts.select("tree", "part", shift.alias("shift"), F.sum("rows").over(of_tree).alias("width"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") - F.col("shift")).drop("row", "part", "shift")


def _climb(every: bool):
    """Nodes above a block of neighbours, up to LEVELS higher: every one, or only the last."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, level, width = (table.column(c)[0].as_py() for c in ("tree", "level", "width"))
        first, hashes, out = table.column("place")[0].as_py(), table.column("hash").to_pylist(), []
        for step in range(1, LEVELS + 1):
            if width == 1:
                break
            hashes, first, width = _parents(hashes), first // RUN, -(-width // RUN)
            made = [(tree, level + step, first + i, width, h) for i, h in enumerate(hashes)]
            out = out + made if every else made
        if not out and not every:
            out = [(tree, level, first, width, hashes[0])]
        names = [c.split()[0] for c in NODES.split(", ")]
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)], names)

    return run


def _nodes_above(nodes: DataFrame) -> DataFrame:
    """``nodes``, one level of some trees at a multiple of LEVELS or the top, with all nodes above them."""
    out, below = nodes, nodes.where("width > 1")
    while not below.isEmpty():
        block = F.floor(F.col("place") / BLOCK).alias("block")
        above = below.groupBy("tree", block).applyInArrow(_climb(True), NODES).checkpoint()
        out, below = out.union(above), above.where((F.col("width") > 1) & (F.col("level") % LEVELS == 0))
    return out


def missing(place: int, width: int, level: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the nodes needed to get from a node to the top of its tree."""
    while width > 1:
        first = place - place % RUN
        yield from ((level, i) for i in range(first, min(first + RUN, width)) if i != place)
        place, width, level = place // RUN, -(-width // RUN), level + 1


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that a block of leaves lacks: those beside its own path, in its tree and in the top one."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            for level, place in missing(row["place"], row["width"], row["level"]):
                out.append((row["tree"], row["block"], row["tree"], level, place))
            for level, place in missing(row["top_place"], row["top_width"], 0):
                out.append((row["tree"], row["block"], TOP, level, place))
        types = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
        columns = zip(*out) if out else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["tree", "block", "of", "level", "place"])


def _expand(key: tuple, leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proofs of all leaves of a block from its leaves and the nodes fetched for it."""
    leaves = leaves.sort_by("place")
    known = {
        (of, level, place): h
        for of, level, place, h in zip(*[fetched.column(c).to_pylist() for c in ("of", "level", "place", "hash")])
    }
    tree, width, top_place, top_width = (leaves.column(c)[0].as_py() for c in ("tree", "width", "top_place", "top_width"))
    place, hashes, level = leaves.column("place")[0].as_py(), leaves.column("hash").to_pylist(), 0
    before, after, steps, count = [], [], [], len(hashes)

    def add(run_of: Sequence[str]) -> None:
        joined = "".join(run_of)
        size = len(run_of[0])
        before.extend(joined[: size * i] for i in range(len(run_of)))
        after.extend(joined[size * (i + 1) :] for i in range(len(run_of)))

    at = np.arange(count)
    while width > 1 and level < LEVELS:
        steps.append(len(before) + at)
        for i in range(0, len(hashes), RUN):
            add(hashes[i : i + RUN])
        hashes, at = _parents(hashes), at // RUN
        place, width, level = place // RUN, -(-width // RUN), level + 1

    def to_top(of: str, node: str, place: int, width: int, level: int) -> str:
        while width > 1:
            first = place - place % RUN
            run_of = [node if i == place else known[of, level, i] for i in range(first, min(first + RUN, width))]
            steps.append(np.full(count, len(before) + place - first))
            add(run_of)
            node, place, width, level = _hash("".join(run_of)), place // RUN, -(-width // RUN), level + 1
        return node

    subroot = to_top(tree, hashes[0], place, width, level)
    root = to_top(TOP, subroot, top_place, top_width, 0)
    taken = pa.array(np.stack(steps, axis=1).ravel() if steps else np.empty(0, np.int64))
    pairs = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(taken) for x in (before, after)], ["before", "after"])
    proof = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * len(steps), pa.int32()), pairs)
    return pa.table([leaves.column("data"), proof, pa.array([subroot] * count), pa.array([root] * count)], ["data", "proof", "subroot", "root"])


def prove_rows(leaves: DataFrame, group_col: str, order: Sequence[str], leaf_col: str = "leaf") -> DataFrame:
    """Add proof, subroot and root to rows that hold their own digest in ``leaf_col``.

    Each value of ``group_col`` (null is one, and comes first; the others go by their bytes) has a
    tree of its own, with leaves by ``order``, nulls first, and by digest where that is equal; so
    repeated rows are leaves side by side. ``proof`` lists, from the leaf up, the digests
    before and after the path at each level. A block of leaves fetches the few nodes that it
    lacks once, derives all others, and gives each of its leaves a whole proof. Columns of
    the three names are replaced. Without rows there is no root.
    """
    leaves = leaves.drop("proof", "subroot", "root")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    names = [f"by_{i}" for i in range(len(order))]
    rows = leaves.select(
        tree.alias("tree"), *[F.col(c).alias(n) for c, n in zip(order, names)], F.col(leaf_col).alias("hash"), F.struct("*").alias("data")
    )
    rows = _numbered(rows.checkpoint(), [*names, "hash"]).withColumn("level", F.lit(0))
    trees = rows.where("place = 0").select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"))
    trees = _numbered(trees, ["name"]).select(
        F.col("name").alias("tree"), F.col("place").alias("top_place"), F.col("width").alias("top_width")
    )
    rows = rows.join(trees, "tree").withColumn("block", F.floor(F.col("place") / BLOCK))
    blocks = rows.select("tree", "block", "level", "place", "width", "hash").groupBy("tree", "block").applyInArrow(_climb(False), NODES)
    blocks = blocks.checkpoint()
    nodes = _nodes_above(blocks)
    subroots = nodes.where("width = 1").join(trees, "tree").select(
        F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("top_place").alias("place"), F.col("top_width").alias("width"), "hash"
    )
    every = nodes.union(_nodes_above(subroots)).withColumnRenamed("tree", "of").drop("width")
    wanted = blocks.join(trees, "tree").withColumn("block", F.col("place")).mapInArrow(_wanted, "tree string, block long, of string, level int, place long")
    fetched = wanted.join(every, ["of", "level", "place"])
    schema = StructType([
        StructField("data", rows.schema["data"].dataType), StructField("proof", ArrayType(PROOF)),
        StructField("subroot", StringType()), StructField("root", StringType()),
    ])
    needed = rows.select("tree", "block", "place", "width", "top_place", "top_width", "hash", "data")
    proved = needed.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expand, schema)
    return proved.select("data.*", "proof", "subroot", "root")
