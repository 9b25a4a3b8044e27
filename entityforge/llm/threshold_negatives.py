"""Hard negatives for contrastive training, found with Fagin's threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose sorted lists a task holds at once.
BLOCK_ROWS = 1 << 16
#: Entries first read from every list; each further reading is so many times as deep.
FIRST_DEPTH, DEEPER = 64, 4

FOUND = "anchor_id long, high long, id long, score long"


class SortedLists:
    """One list of rows for each dimension, ordered by that component."""

    def __init__(self, ids: np.ndarray, labels: list[str], vectors: np.ndarray):
        order = np.argsort(ids)  # of equal scores, the first place has the smallest id
        names, self.label = np.unique(np.array(labels, object)[order], return_inverse=True)
        self.name = {name: i for i, name in enumerate(names)}
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.real = self.vectors.astype(np.float64)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products of the rows with the anchor, exact in either way."""
        if self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) >= 1 << 53:
            return self.vectors[rows] @ anchor
        if 2 * len(rows) > len(self.ids):
            return (self.real @ anchor)[rows].astype(np.int64)
        return (self.real[rows] @ anchor).astype(np.int64)

    def best(
        self, anchor: np.ndarray, own: int, label: str, same: bool, windows: list[tuple[int, int]], k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(high, ids, scores) of the ``k`` best rows with a score from low to high, for every window.

        Lists are read from the end that the anchor's sign favours. No unread row can score more
        than the rows last read would together; reading ends once that bound is strictly below
        the k-th score, or else the lower end, of every window.
        """
        n, up, down = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        fits = (self.label == self.name.get(label, -1)) == same
        fits &= self.ids != own
        seen, scored = np.zeros(n, bool), np.zeros(n, bool)
        held = {window: (np.empty(0, np.int64), np.empty(0, np.int64)) for window in windows}
        depth, bound = 0, None
        while depth < n:
            end = min(n, max(FIRST_DEPTH, depth * DEEPER))
            seen[self.order[n - end : n - depth, up]] = True
            seen[self.order[depth:end, down]] = True
            if end == n:
                seen[:] = True
            bound = int(anchor[up] @ self.vectors[self.order[n - end, up], up]) + int(
                anchor[down] @ self.vectors[self.order[end - 1, down], down]
            )
            rows = np.flatnonzero(seen & ~scored & fits)
            scored |= seen
            depth, score, done = end, self.scores(rows, anchor), True
            for (low, high), (places, values) in held.items():
                inside = (score >= low) & (score <= high)
                places, values = np.concatenate([places, rows[inside]]), np.concatenate([values, score[inside]])
                if len(values) > k:
                    near = np.flatnonzero(values >= np.partition(values, -k)[-k])
                    near = near[np.lexsort([places[near], -values[near]])[:k]]
                    places, values = places[near], values[near]
                held[low, high] = places, values
                done &= bound < (values.min() if len(values) == k else low)
            if done:
                break
        for (_, high), (places, values) in held.items():
            yield high, self.ids[places], values


def _search(same: bool, k: int):
    """Rows of a block come before the anchors that search it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, lists = None, [], None
        for batch in batches:
            names = ("dims", "part_of", "part", "asks")
            keys = list(zip(*[batch.column(name).to_pylist() for name in names]))
            start, found = 0, []
            for key, run_of in groupby(keys):
                rows = batch.slice(start, len(list(run_of)))
                start += rows.num_rows
                if key[:3] != block:
                    block, held, lists = key[:3], [], None
                ids, labels = rows.column("id").to_numpy(), rows.column("label").to_pylist()
                vectors = rows.column("v").flatten().to_numpy().reshape(len(ids), key[0])
                if not key[3]:
                    held.append((ids, labels, vectors))
                    continue
                if lists is None and held:
                    lists = SortedLists(
                        np.concatenate([h[0] for h in held]), [x for h in held for x in h[1]], np.concatenate([h[2] for h in held])
                    )
                    held = []
                if lists is None:
                    continue
                windows = rows.column("windows").to_pylist()
                for own, label, anchor, wanted in zip(ids, labels, vectors, windows):
                    for high, near, score in lists.best(anchor, own, label, same, [(w["low"], w["high"]) for w in wanted], k):
                        found.append((np.full(len(near), own), np.full(len(near), high), near, score))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "high", "id", "score"])

    return run


def _best_rows(rows: DataFrame, asks: DataFrame, part_of: Column, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every window of every anchor, ranked.

    Rows stay in blocks of about BLOCK_ROWS within ``part_of``; only anchors are sent to each of
    them. A task holds one block, however many anchors there are.
    """
    rows, asks = rows.withColumn("part_of", part_of), asks.withColumn("part_of", part_of)
    sizes = rows.groupBy("dims", "part_of").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    none = F.array().cast("array<struct<low: bigint, high: bigint>>")
    columns = ("dims", "part_of", "part", "asks", "id", "label", "v", "windows")
    lists = rows.join(sizes, ["dims", "part_of"]).withColumns(
        {"part": F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), "asks": F.lit(False), "windows": none}
    )
    sent = asks.join(sizes, ["dims", "part_of"]).withColumns(
        {"part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "asks": F.lit(True)}
    )
    block = ("dims", "part_of", "part")
    met = lists.select(*columns).union(sent.select(*columns)).repartition(*block).sortWithinPartitions(*block, "asks")
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "id")
    return met.mapInArrow(_search(same, k), FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the other-label rows that score nearly as high.

    A row's score is its inner product with the anchor, each component x taken as
    floor(scale * x). An anchor's positives are its ``positives`` best rows of the same label.
    The negatives of a positive are the ``negatives`` best rows of other labels that score no
    more than it and at least ``least_percent`` percent of it. Of equal scores the smaller id comes
    first. Both searches read lists that are sorted by component, as far as they must.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Rows take no part if their id, label or vector is null, or the vector is empty or holds a null
    or non-finite component; vectors are only compared with those of equal length. Rows that
    share an id count as one, the smallest.
    """
    x = F.col(vector_col)
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    known = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & (F.size(x) > 0)
    row = F.struct(
        F.size(x).alias("dims"),
        F.transform(x, lambda c: F.floor(scale * c.cast("double"))).alias("v"),
        F.col(label_col).cast("string").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    rows = vectors.where(known & usable).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row"))
    rows = rows.select("id", "row.*").checkpoint()
    asks = rows.where("anchor")
    whole = F.array(F.struct(F.lit(-(1 << 63)).alias("low"), F.lit((1 << 63) - 1).alias("high")))
    near = _best_rows(rows, asks.withColumn("windows", whole), F.col("label"), True, positives)
    near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low = F.ceil(F.col("positive_score") * least_percent / 100)
    windows = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set(F.struct(low.alias("low"), F.col("positive_score").alias("high"))).alias("windows")
    )
    far = _best_rows(rows, asks.join(windows, "id"), F.lit(""), False, negatives)
    far = far.select("anchor_id", F.col("high").alias("positive_score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
