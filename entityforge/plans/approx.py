"""Cheap estimates over the raw tables: distinct counts, quantiles, frequent codes.

Each is a single aggregation whose per-group state is a small sketch (HyperLogLog++ for
distinct counts, a Greenwald-Khanna summary for quantiles), merged map-side, so the cost
does not grow with the size of a group and a hot campus costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityforge.functions import decimal_number
from entityforge.operators.codes import CodeMaps
from entityforge.plans.reports import _code_rows, _with_labels
from entityforge.plans.state import live_offerings
from entityforge.sources.raw import RawSource

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def offerings_per_campus(offering: DataFrame) -> DataFrame:
    """Estimated distinct offering codes and courses per raw campus, all versions."""
    return offering.groupBy("espcampus").agg(
        F.approx_count_distinct("espcod", DISTINCT_RSD).cast("double").alias("est_offerings"),
        F.approx_count_distinct("curcod", DISTINCT_RSD).cast("double").alias("est_courses"),
    )


def duration_quantiles(live_rows: DataFrame, code_map: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile length in months per delivery-mode label."""
    df = live_rows.select("espmodalidade", decimal_number("espduracao").alias("months"))
    df = df.where(F.col("months").isNotNull())
    df = CodeMaps(code_map).label(df, "espmodalidade", "mode", "mode_label", null_entry=True)
    return df.groupBy("mode_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("months", 0.5, QUANTILE_ACCURACY).alias("p50"),
        F.percentile_approx("months", 0.9, QUANTILE_ACCURACY).alias("p90"),
    )


# Share of a column's rows above which an unmapped code is reported. Any cut between the
# must-report share (0.5%) and the must-not-report share (0.25%) is valid; the middle is
# the furthest from both.
FREQUENT_SHARE = 0.00375


def frequent_unmapped_codes(raw: RawSource, share: float = FREQUENT_SHARE) -> DataFrame:
    """Unmapped raw codes above ``share`` of their column's rows, with their counts.

    One pass over each coded column: counts per (column, code) are combined map-side, so
    the shuffle carries one row per distinct code per task. The counts are exact, which is
    as cheap here as a frequency sketch because distinct codes are few.
    """
    counts = (
        _code_rows(raw, False)
        .groupBy("source_column", "raw_code", "map_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = counts.withColumn("_total", F.sum("n").over(Window.partitionBy("source_column")))
    labelled = _with_labels(counts, raw.code_map)
    return labelled.where(
        F.col("raw_code").isNotNull() & ~F.col("mapped") & (F.col("n") > F.col("_total") * share)
    ).select("source_column", "raw_code", F.col("n").cast("double").alias("est_rows"))


def run_approx_offerings_per_campus(spark: SparkSession, root: str) -> DataFrame:
    return offerings_per_campus(RawSource(spark, root).offering)


def run_approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return duration_quantiles(live_offerings(spark, root), RawSource(spark, root).code_map)


def run_approx_frequent_unmapped_codes(spark: SparkSession, root: str) -> DataFrame:
    return frequent_unmapped_codes(RawSource(spark, root))
