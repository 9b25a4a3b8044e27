"""The training corpus from raw documents: known languages, no repeats, no benchmark text, packed.

Each stage takes (spark, docs, root) and works on all that the stage before it kept; ``root`` is the
folder of the raw tables. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.llm.circulant_minhash import near_duplicates
from entityforge.llm.decontaminate import benchmark_leaks
from entityforge.llm.harmonic_packing import pack
from entityforge.llm.language_id import UNDETERMINED, identify_language, labelled_samples
from entityforge.llm.line_dedup import drop_repeated_lines
from entityforge.llm.queries import END_ID, table, tokenizer_path
from entityforge.sources.workspace import work_dir


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a language; one without text or letters goes. A missing label is filled in."""
    found = identify_language(docs, labelled_samples(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without repeated lines; one that has no other lines goes."""
    left = drop_repeated_lines(docs).where("text is not null")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def named(docs: DataFrame) -> DataFrame:
    """Documents with ``_id``: their id or, without one, a number made from the text, above all usual ids."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), made))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near copies, once if its row is repeated.

    Documents without an id take part under one made from their text.
    """
    rows = named(docs)
    copies = near_duplicates(rows, id_col="_id").where("not kept").select(F.col("doc_id").alias("_id"))
    return rows.join(copies, "_id", "left_anti").dropDuplicates(["_id"]).select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    An item of one or two words proves nothing: any text may hold it. A character of a script
    without spaces counts as a word.
    """
    items, rows = table(spark, root, "benchmark"), named(docs)
    telling = items.where(F.regexp_count("text", F.lit(r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{N}]+")) > 2)
    leaks = benchmark_leaks(rows, telling, id_col="_id").select(F.col("doc_id").alias("_id"))
    return rows.join(leaks, "_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"), END_ID)


STAGES = [
    ("language ID", known_language),
    ("line dedup", new_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each writes its result to the shared work folder."""
    docs, folder = table(spark, root, "documents"), work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
