"""Versions of a key: ranking and keeping the latest.

Raw tables carry every change of a source row as a new row. "Latest" orders a key's rows by
parsed change time (newest first, unparseable last), then by later landing batch, then by
tie-break columns; remaining columns are compared last so the choice is deterministic.

Top-1 per key is ``row_number`` + filter, which Spark plans as a ``WindowGroupLimit`` on
both sides of the shuffle: a hot key sends at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_keys(spec: Sequence[str | Column]) -> list[Column]:
    """Columns of an order spec; ``"name"`` or ``"name asc"`` / ``"name desc"``, NULL last."""
    out = []
    for item in spec:
        if not isinstance(item, str):
            out.append(item)
            continue
        name, _, direction = item.partition(" ")
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction.strip() == "desc" else c.asc_nulls_last())
    return out


def latest_order(
    time_col: str = "change_time",
    ties: Sequence[str | Column] = (),
    batch_col: str | None = "batch_date",
) -> list[Column]:
    """Newest parsed time first (NULL last), then later batch, then the given tie-breaks."""
    spec: list[str | Column] = [f"{time_col} desc"]
    if batch_col:
        spec.append(f"{batch_col} desc")
    return sort_keys(spec + list(ties))


def _full_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> list[Column]:
    named = {c for c in df.columns if c in keys}
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in named]
    return list(order) + rest


def rank_versions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "version_rank",
    deterministic: bool = True,
) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order``; equal rows get consecutive numbers."""
    order = sort_keys(order)
    full = _full_order(df, keys, order) if deterministic else list(order)
    w = Window.partitionBy(*keys).orderBy(*full)
    return df.withColumn(name, F.row_number().over(w))


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first in ``order``, remaining ties broken by all other columns."""
    return rank_versions(df, keys, order, "_rank").where(F.col("_rank") == 1).drop("_rank")


def rank_versions_spread(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "version_rank",
    partitions: int | None = None,
) -> DataFrame:
    """``rank_versions`` for keys that may hold a large share of all rows.

    Rows are range-partitioned by (key, full order), which cuts a hot key into many
    ordered pieces; the piece id is fixed by a checkpoint (in the session's checkpoint
    folder) so retries cannot move rows. Each row's number is its position within its
    (piece, key) plus the rows of the same key in earlier pieces; equal rows stay in one
    piece, so they still get consecutive numbers. No task holds more than one piece.
    """
    full = _full_order(df, keys, sort_keys(order))
    pieces = ordered_pieces(df, keys, full, partitions)
    local = pieces.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_piece", *keys).orderBy(*full))
    )
    sizes = pieces.groupBy("_piece", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_piece", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = local.join(offsets, ["_piece", *[k for k in keys]], "inner")
    return joined.withColumn(name, (F.col("_local") + F.col("_off")).cast("int")).drop(
        "_piece", "_local", "_off"
    )


def ordered_pieces(
    df: DataFrame, keys: Sequence[str], full: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """``df`` range-partitioned by (key, ``full`` order) with its piece id in ``_piece``.

    Range bounds are sampled over the whole sort key, so a hot key is cut into several
    consecutive pieces. The checkpoint (reliable, in the session's checkpoint folder) fixes
    which piece every row is in, whatever is recomputed later.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartitionByRange(n, *[F.col(k).asc_nulls_last() for k in keys], *full)
        .withColumn("_piece", F.spark_partition_id())
        .checkpoint(eager=True)
    )
