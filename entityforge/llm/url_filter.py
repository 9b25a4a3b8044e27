"""Allow and block rules for URLs, found by a blocked Bloom filter and confirmed by a join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of a block; a key sets one bit in each of them.
BLOCK_WORDS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty without a ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def build_filter(keys: DataFrame, h: Column, blocks: int) -> np.ndarray:
    """The filter over the hashes ``h`` of ``keys``: ``blocks`` blocks (a power of two) of 8 words.

    The bits of a word are joined by an aggregation, so the keys stay distributed and only the
    filter, whose size the parameter fixes, comes to the caller.
    """
    bits = keys.select(
        F.posexplode(F.array(*[F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int") for i in range(BLOCK_WORDS)])),
        F.shiftrightunsigned(h, 48).bitwiseAND(blocks - 1).alias("block"),
    )
    words = bits.groupBy((F.col("block") * BLOCK_WORDS + F.col("pos")).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, col)")).alias("bits")
    )
    out = np.zeros(blocks * BLOCK_WORDS, np.int64)
    for row in words.toLocalIterator():
        out[row.word] = row.bits
    return out.view(np.uint64)


def may_hold(filter_words: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes may be in the filter; a false answer is sure."""
    blocks, found = len(filter_words) // BLOCK_WORDS, np.ones(len(h), bool)
    block = ((h >> np.uint64(48)) & np.uint64(blocks - 1)).astype(np.int64) * BLOCK_WORDS
    for i in range(BLOCK_WORDS):
        found &= (filter_words[block + i] >> ((h >> np.uint64(6 * i)) & np.uint64(63))) & np.uint64(1) == 1
    return found


def _probe(filter_words: np.ndarray):
    @F.pandas_udf("boolean")
    def probe(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(filter_words, hashes.to_numpy(np.int64).view(np.uint64)))

    return probe


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    blocks: int = 1 << 12,
) -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` holds host, path, verdict; a path ends in ``/``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. Every host suffix and path prefix that a
    rule could name is probed in the Bloom filter; possible hits go to an exact join with the
    rules, which removes false positives. ``blocks`` (a power of two, at most 65,536) sets the
    filter's size, 64 bytes each; a small filter only sends more rows to the join.

    Each distinct host and path is judged once. Returns id, host, path, rule (host and path in
    one, null if none fits) and verdict (``default`` if none fits). Of equal rules with different
    verdicts the alphabetically last holds. Rules with a null part or another path never fit.
    """
    rules = rules.where("host is not null and endswith(path, '/') and verdict is not null").select(
        F.concat(F.lower("host"), "path").alias("key"), "host", "path", "verdict"
    )
    depth = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/")) - 1).alias("steps")
    ).first()
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    if depth.labels is None:
        return parts.select(id_col, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    labels = [F.substring_index("host", ".", -n) for n in range(1, depth.labels + 1)]
    prefixes = [F.concat(F.substring_index("path", "/", n), F.lit("/")) for n in range(1, depth.steps + 1)]
    prefixes = [F.when(F.startswith("path", p), p) for p in prefixes]
    keys = F.array_distinct(F.array_compact(F.array(*[F.concat(s, p) for s in labels for p in prefixes])))
    probe = _probe(build_filter(rules, F.xxhash64("key"), blocks))
    possible = (
        parts.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("key"))
        .where(probe(F.xxhash64("key")))
    )
    fits = possible.join(rules.select("key", "verdict"), "key").groupBy("host", "path").agg(
        F.max(F.struct(F.length("key").alias("n"), "key", "verdict")).alias("best")
    )
    return parts.join(fits, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
