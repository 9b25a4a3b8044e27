"""Shards of near-equal size by a k-d tree over document metadata."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups of equal texts above this share of a shard are dealt out before the tree is built.
HEAVY = 1 / 256
#: Binary digits of a coordinate: its place on the dimension, then a hash that parts equal places.
PLACE_BITS, TIE_BITS = 20, 20
#: Digits of a coordinate that one pass over the data settles.
PASS_BITS = 10
#: Documents that are numbered in one task.
BLOCK_ROWS = 4096


def kd_shards(
    docs: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None, shards: int | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Give every document a shard of about ``target_bytes``, or one of ``shards`` equal ones.

    The documents are split at the weighted median of the dimension on which they lie widest
    apart, and each part again, until every leaf is one shard. A median is found by sums over
    ever finer ranges of the coordinate, so each pass shuffles only sums. Equal texts stay
    together: a group has one size and the smallest metadata of its rows. Groups too large to
    be balanced by a cut go first, largest first, to the emptiest leaf; a single group larger
    than a shard makes its shard larger.

    ``dimensions`` names numeric metadata columns. Returns doc_id, size (UTF-8 bytes of the text
    plus 1), text_crc32, shard and slot (numbers the rows of a shard from 0 without gaps). A
    missing text has size 1 and belongs with the empty ones; missing metadata counts as the
    smallest value. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        *[c.cast("double").alias(f"_{n}") for n, c in dimensions.items()],
    )
    names, same = [f"_{n}" for n in dimensions], ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*same).agg(F.sum("size").alias("bytes"), *[F.min(n).alias(n) for n in names]).checkpoint()
    ranges = groups.agg(F.sum("bytes").alias("bytes"), *[f(n).alias(f.__name__ + n) for n in names for f in (F.min, F.max)]).first()
    leaves = shards or max(1, -(-(ranges.bytes or 0) // target_bytes))
    share = (ranges.bytes or 0) / leaves
    free, heavy = _deal_heavy(groups.where(F.col("bytes") > max(1, share * HEAVY)), leaves, share)
    points = groups.where(F.col("bytes") <= max(1, share * HEAVY)).select(
        *same, "bytes", F.lit(0).alias("node"),
        F.array(*[_coordinate(n, ranges[f"min{n}"], ranges[f"max{n}"]) for n in names]).alias("at"),
    )
    light = _split(points, free).select(*same, F.col("node").alias("shard"))
    dealt = rows.join(light.unionByName(heavy.select(*same, "shard")), same)
    return _number(dealt).select("doc_id", "size", "text_crc32", "shard", "slot")


def _coordinate(name: str, low: float | None, high: float | None) -> Column:
    """Place between the smallest and largest value, followed by a hash of the text."""
    steps = (1 << PLACE_BITS) - 1
    place = F.coalesce(F.floor((F.col(name) - (low or 0)) / (((high or 0) - (low or 0)) or 1) * steps), F.lit(0))
    return F.shiftleft(place, TIE_BITS) + F.xxhash64("text_hash").bitwiseAND((1 << TIE_BITS) - 1)


def _deal_heavy(heavy: DataFrame, leaves: int, share: float) -> tuple[list[float], DataFrame]:
    """Room left in each leaf, and the leaf of each heavy group. There are at most leaves / HEAVY."""
    spark = heavy.sparkSession
    emptiest, out = [(0, i) for i in range(leaves)], []
    for g in heavy.select("text_hash", "text_crc32", "size", "bytes").orderBy(F.desc("bytes"), "text_hash").collect():
        used, leaf = heapq.heappop(emptiest)
        heapq.heappush(emptiest, (used + g.bytes, leaf))
        out.append((g.text_hash, g.text_crc32, g.size, leaf))
    free = [max(0.0, share - used) for used, _ in sorted(emptiest, key=lambda x: x[1])]
    return free, spark.createDataFrame(out, "text_hash long, text_crc32 long, size long, shard int")


def _split(points: DataFrame, free: list[float]) -> DataFrame:
    """Replace ``node`` by the leaf of each point. A node is named by the first of its leaves."""
    spark, ends = points.sparkSession, {0: len(free)}
    while any(end - node > 1 for node, end in ends.items()):
        dims = range(len(points.select("at").first()["at"]) if not points.isEmpty() else 0)
        spread = {
            r.node: r
            for r in points.groupBy("node").agg(
                F.sum("bytes").alias("bytes"), *[(F.max(F.col("at")[d]) - F.min(F.col("at")[d])).alias(f"d{d}") for d in dims]
            ).collect()
        }
        cut, next_ends = [], {}
        for node, end in ends.items():
            middle = (node + end) // 2
            if end - node < 2 or node not in spread:
                next_ends[node] = end
                continue
            next_ends |= {node: middle, middle: end}
            room = sum(free[node:end])
            part = sum(free[node:middle]) / room if room else (middle - node) / (end - node)
            widest = max(dims, key=lambda d: spread[node][f"d{d}"])
            cut.append((node, middle, widest, part * spread[node].bytes))
        if not cut:
            break
        bounds = _medians(points, cut)
        nodes = F.broadcast(spark.createDataFrame(bounds, "node int, middle int, widest int, bound long"))
        points = points.join(nodes, "node", "left").withColumn(
            "node", F.when(F.get("at", "widest") >= F.col("bound"), F.col("middle")).otherwise(F.col("node"))
        ).drop("middle", "widest", "bound").checkpoint()
        ends = next_ends
    return points


def _medians(points: DataFrame, cut: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, int]]:
    """For each node to cut: where on its widest dimension the wanted bytes lie below.

    Each pass sums the bytes in 2**PASS_BITS ranges of what is left of the coordinate and goes
    on with the range that holds the bound. The result is a row for each node.
    """
    spark, state = points.sparkSession, {node: (middle, d, wanted, 0) for node, middle, d, wanted in cut}
    for digits in range(PLACE_BITS + TIE_BITS - PASS_BITS, -1, -PASS_BITS):
        rows = [(node, d, wanted, low) for node, (_, d, wanted, low) in state.items()]
        nodes = F.broadcast(spark.createDataFrame(rows, "node int, widest int, wanted double, low long"))
        step = F.shiftright(F.get("at", "widest") - F.col("low"), digits).alias("step")
        sums = points.join(nodes, "node").select("node", "wanted", "bytes", step).where(
            (F.col("step") >= 0) & (F.col("step") < 1 << PASS_BITS)
        ).groupBy("node", "wanted", "step").agg(F.sum("bytes").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("step"))
        reached = sums.withColumn("upto", upto).where("upto >= wanted")
        for r in reached.groupBy("node").agg(F.min(F.struct("step", "upto", "bytes")).alias("r")).collect():
            middle, d, wanted, low = state[r.node]
            below = r.r.upto - r.r.bytes
            last = digits == 0 and wanted - below > r.r.upto - wanted  # the nearer side of the last step
            state[r.node] = middle, d, wanted - below, low + ((r.r.step + last) << digits)
    return [(node, middle, d, low) for node, (middle, d, _, low) in state.items()]


def _number(rows: DataFrame) -> DataFrame:
    """Add ``slot``: blocks of documents are numbered on their own, after the blocks before them."""
    blocks = max(1, rows.count() // BLOCK_ROWS)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    starts = rows.groupBy("shard", "block").agg(F.count("*").alias("n")).select("shard", "block", before.alias("start"))
    order = Window.partitionBy("shard", "block").orderBy("doc_id", "text_hash")
    return rows.withColumn("in_block", F.row_number().over(order) - 1).join(starts, ["shard", "block"]).withColumn(
        "slot", F.col("start") + F.col("in_block")
    )
