"""Writes that deal rows out by partition value."""

from __future__ import annotations

from pyspark.sql import functions as F

from entityforge.sources import sinks


def test_large_value_is_dealt_out_in_parts_and_small_ones_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(sinks, "PART_ROWS", 1000)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # few rows would else end in one task
    rows = spark.range(0, 20_000, 1, 1).selectExpr("id", "CASE WHEN id < 100 THEN 1 WHEN id < 200 THEN NULL ELSE 2 END AS day")
    spark.conf.set(joined, "false")
    try:
        dealt = sinks.in_parts(rows, ["day"], rows.select("day"))
        found = dealt.withColumn("task", F.spark_partition_id()).groupBy("day", "task").count().collect()
    finally:
        spark.conf.unset(joined)
    assert dealt.columns == rows.columns
    by_day = {day: [r["count"] for r in found if r.day == day] for day in (1, None, 2)}
    assert by_day[1] == by_day[None] == [100]
    assert sum(by_day[2]) == 19_800 and len(by_day[2]) > 2
