"""Exact nearest rows by inner product over a bit-sliced index of quantised vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one index block.
BLOCK_ROWS = 1 << 16
#: Queries that are answered against a block in one go: at least, where that keeps all tasks busy, and at most.
FEW_QUERIES, MANY_QUERIES = 1 << 7, 1 << 13

INDEX = "dims int, block int, ids binary, low long, width int, planes binary"
QUERIES = "dims int, part int, ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score long"


def _sorted_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, each once, and their vectors."""
    ids = table.column("id").to_numpy()
    vectors = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort([*vectors.T[::-1], ids]) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    first = np.diff(ids, prepend=ids[0] - 1) != 0
    return ids[first], vectors[first]


def _slice_block(key: tuple, table: pa.Table) -> pa.Table:
    """One bitmap for each binary digit of each attribute, over the rows of a block."""
    ids, vectors = _sorted_rows(table)
    low = int(vectors.min())
    width = max(1, int(vectors.max() - low).bit_length())
    padded = np.zeros((vectors.shape[1], -(-len(ids) // 64) * 64), np.uint64)
    padded[:, : len(ids)] = (vectors - low).T.view(np.uint64)
    planes = [np.packbits((padded >> np.uint64(b)) & np.uint64(1) == 1, axis=1, bitorder="little") for b in range(width)]
    row = [[key[0].as_py()], [key[1].as_py()], [ids.tobytes()], [low], [width], [np.stack(planes, axis=1).tobytes()]]
    return pa.table(row, schema=pa.schema(
        [("dims", pa.int32()), ("block", pa.int32()), ("ids", pa.binary()), ("low", pa.int64()), ("width", pa.int32()), ("planes", pa.binary())]
    ))


def _gather_queries(key: tuple, table: pa.Table) -> pa.Table:
    ids, vectors = _sorted_rows(table)
    row = [[key[0].as_py()], [key[1].as_py()], [ids.tobytes()], [vectors.tobytes()]]
    return pa.table(row, schema=pa.schema([("dims", pa.int32()), ("part", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))


def add_slices(planes: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Sum of bitmaps, each worth a power of two, as the bitmaps of the sum's binary digits.

    Three bitmaps of one worth become one of the same and one of twice the worth, all rows and
    many bitmaps at a time, until one of each worth is left.
    """
    out, worth = [], 0
    while any(len(p) for w, p in planes.items() if w >= worth):
        here, carried = planes.get(worth), []
        while here is not None and len(here) > 1:
            if len(here) == 2:
                a, b = here
                carried.append((a & b)[None])
                here = (a ^ b)[None]
                break
            n = len(here) // 3
            a, b, c = here[:n], here[n : 2 * n], here[2 * n : 3 * n]
            half = a ^ b
            carried.append((a & b) | (half & c))
            here = np.concatenate([half ^ c, here[3 * n :]])
        if carried:
            planes[worth + 1] = np.concatenate([*([planes[worth + 1]] if worth + 1 in planes else []), *carried])
        out.append(here[0] if here is not None and len(here) else None)
        worth += 1
    empty = next((np.zeros_like(p) for p in out if p is not None), None)
    return [empty if p is None else p for p in out]


def top_rows(digits: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest sums among the allowed rows; of equal sums the first places."""
    sure, open_rows = np.zeros_like(allowed), allowed
    for plane in reversed(digits):
        more = sure | (open_rows & plane)
        n = int(np.bitwise_count(more).sum())
        if n > k:
            open_rows = open_rows & plane
        else:
            sure, open_rows = more, open_rows & ~plane
            if n == k:
                return _places(sure)
    rest = _places(open_rows)[: k - int(np.bitwise_count(sure).sum())]
    return np.concatenate([_places(sure), rest])


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _search(k: int):
    def answer(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids, queries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
        dims, width, low = row["dims"], row["width"], row["low"]
        planes = np.frombuffer(row["planes"], np.uint64).reshape(dims * width, -1)
        planes = np.concatenate([planes, ~planes])  # the second half serves negative attributes
        every = np.packbits(np.arange(planes.shape[1] * 64) < len(ids), bitorder="little").view(np.uint64)
        at, digit = np.divmod(np.arange(dims * width), width)
        for query, vector in zip(queries, np.frombuffer(row["vectors"], np.int64).reshape(len(queries), dims)):
            size, down = np.abs(vector), vector < 0
            used = {}
            for j in range(int(size.max()).bit_length()):
                on = np.flatnonzero((size[at] >> j) & 1)
                for b in range(width):
                    mine = on[digit[on] == b]
                    used.setdefault(j + b, []).append(mine + dims * width * down[at[mine]])
            digits = add_slices({w: planes[np.concatenate(p)] for w, p in used.items()})
            allowed, own = every.copy(), np.searchsorted(ids, query)
            if own < len(ids) and ids[own] == query:
                allowed[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
            best = top_rows(digits, allowed, k)
            score = np.full(len(best), low * vector.sum() - ((1 << width) - 1) * size[down].sum(), np.int64)
            for w, plane in enumerate(digits):
                score += (((plane[best // 64] >> (best % 64).astype(np.uint64)) & np.uint64(1)) << np.uint64(w)).astype(np.int64)
            yield np.full(len(best), query), ids[best], score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = list(answer(batch.slice(i, 1).to_pylist()[0]))
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def top_k(
    vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``queries`` selects.

    Each component x counts as floor(scale * x). The index keeps, for blocks of rows, one bitmap
    for every binary digit of every component. A query adds up the bitmaps that its own digits
    select with bitwise arithmetic and walks the sum from its most significant digit down to
    find the best rows; those that are equal at the boundary are taken by smallest id. Every
    query meets every block, and the best of all blocks are merged. A block is sent once for each
    part of the queries, so the parts are as large as a task can answer once there are many blocks.

    Returns query_id, rank (from 1), vec_id, score. A query's own id is no candidate. Vectors
    that are null or empty, or hold a null or non-finite component, take no part; vectors are
    only compared with those of equal length. Rows that share an id count as one, the smallest.
    """
    x = F.col(vector_col)
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0) & usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.size(x).alias("dims"),
        F.transform(x, lambda c: F.floor(scale * c.cast("double"))).alias("v"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    )
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("asked")).first()
    blocks = -(-counts.rows // BLOCK_ROWS) or 1
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, -(-counts.asked // MANY_QUERIES), min(-(-counts.asked // FEW_QUERIES), -(-tasks // blocks)))
    place = F.xxhash64("id")
    index = rows.groupBy("dims", F.pmod(place, F.lit(blocks)).cast("int").alias("block")).applyInArrow(_slice_block, INDEX)
    asked = rows.where("asks").groupBy("dims", F.pmod(place, F.lit(parts)).cast("int").alias("part"))
    asked = asked.applyInArrow(_gather_queries, QUERIES).withColumnRenamed("ids", "query_ids")
    met = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(index, ["dims", "block"])
    found = met.repartition("part", "block").mapInArrow(_search(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
