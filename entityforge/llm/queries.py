"""The language-model data operators applied to whole tables under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.llm.bit_sliced_topk import top_k
from entityforge.llm.circulant_minhash import near_duplicates
from entityforge.llm.decontaminate import benchmark_leaks
from entityforge.llm.harmonic_packing import pack
from entityforge.llm.kd_shards import kd_shards
from entityforge.llm.language_id import identify_language, labelled_samples
from entityforge.llm.line_dedup import drop_repeated_lines
from entityforge.llm.merkle_manifest import folded, proof_digest, prove_rows, row_digest
from entityforge.llm.pu_toxicity import learn_toxicity, score_toxicity
from entityforge.llm.subword_lattice import lattice_scores
from entityforge.llm.threshold_negatives import hard_negatives
from entityforge.llm.url_filter import judge_urls
from entityforge.llm.wrappers import extract_text

#: Rules of the crawl: host, path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Id that ends every packed document.
END_ID = 2
#: Documents with this toxicity score or more count as toxic.
TOXIC_FROM = 0.3


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(folds: int) -> Column:
    """One of ``folds`` parts of the documents, told by their ids, that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier line already has."""
    return drop_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from the counts."""
    scored = lattice_scores(table(spark, root, "documents"), ~held_out(7), tokenizer_path("piece_bpe_32k.model"), F.col("lang"))
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near-equal bytes."""
    dimensions = {
        "doc_id": F.col("doc_id"), "source": F.crc32("source"), "lang": F.crc32("lang"), "n_chars": F.log1p("n_chars"),
    }
    return kd_shards(table(spark, root, "documents"), dimensions, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    found = identify_language(docs.select("doc_id", "text"), labelled_samples(docs.where(~held_out(4))))
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(table(spark, root, "pages"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document, by pairs of words."""
    return near_duplicates(table(spark, root, "documents"), shingle_words=2)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best rows for every twentieth vector."""
    return top_k(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training sequences of 4096 tokens."""
    return pack(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, root, "pages"), rules)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, marks = table(spark, root, "documents"), table(spark, root, "labels").where(~held_out(4))
    share = marks.agg(F.avg(F.when(F.col("toxic").isNotNull(), F.col("toxic") == 1).cast("double"))).first()[0]
    models = learn_toxicity(docs.where(~held_out(4)), marks.where("toxic = 1"), share or 0.0)
    return score_toxicity(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def contrastive_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh is given the next label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(table(spark, root, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document checked against the manifest of all; half of them have lost their line feeds since."""
    docs = table(spark, root, "documents")
    fields = ("doc_id", "source", "lang", "n_chars")
    cut = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    found = F.when(cut, row_digest(*fields, F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = docs.select("doc_id", "source", row_digest(*fields, "text").alias("leaf"), found.alias("found"))
    proved = prove_rows(leaves, "source", ["doc_id"]).withColumn("folded_root", folded(F.coalesce("found", "leaf"), "proof"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
