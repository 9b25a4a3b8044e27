"""Spark settings for running the jobs at any scale.

The jobs rely on adaptive execution: it coalesces small shuffle partitions, splits skewed
join partitions (a hot campus or course), splits hot partition values before writes (the
``rebalance`` hint of the entity sink) and turns joins into broadcasts when a side turns
out small at run time. Shuffle partitions are sized from the input so that each holds
about ``partition_bytes`` before coalescing.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions: enough for ``partition_bytes`` each (Parquet expands about 3x in
    memory), never fewer than twice the cores; adaptive execution coalesces the excess.
    The advisory size that coalescing and skew splitting aim for is ``partition_bytes`` on
    large inputs and smaller on small ones, so every core still gets work.
    """
    expanded = 3 * input_bytes
    partitions = max(2 * cores, math.ceil(expanded / partition_bytes))
    advisory = min(partition_bytes, max(8 * MB, expanded // (2 * cores)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * MB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app: str, conf: dict[str, str], master: str | None = None) -> SparkSession:
    """A session with the given settings (``master`` only for local runs)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()
