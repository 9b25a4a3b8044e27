"""Learned models over the raw tables, trained and applied with Spark ML.

Training data, features and scoring are DataFrames; the estimators fit on the executors
(Spark ML's distributed optimisers), so nothing is collected to the Spark driver but the fitted
coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityforge.functions import decimal_number
from entityforge.plans.latest import crosswalk_latest
from entityforge.plans.state import live, state_until
from entityforge.sources.raw import RawSource
from entityforge.sources.workspace import stored, work_dir

# Labelled keys whose md5(campus-code) starts with one of these hex digits are held out.
HOLDOUT_PREFIXES = ("0", "1", "2")

_CATEGORIES = ("campus", "espmodalidade", "espturno", "esptipo", "months_text")


def _holdout(df: DataFrame) -> DataFrame:
    h = F.substring(F.md5(F.concat_ws("-", F.col("espcampus"), F.col("espcod").cast("string"))), 1, 1)
    return df.withColumn("holdout", h.isin(*HOLDOUT_PREFIXES))


def _category(c: str):
    """A categorical text column with NULL and empty text as categories of their own."""
    x = F.col(c)
    return F.when(x.isNull(), F.lit("<null>")).when(x == "", F.lit("<empty>")).otherwise(x)


def migration_features(live_rows: DataFrame) -> DataFrame:
    """Model inputs from an offering's own columns only (no crosswalk values)."""
    months = decimal_number("espduracao")
    return live_rows.select(
        "espcod", "espcampus",
        *[_category(c).alias(c) for c in ("espmodalidade", "espturno", "esptipo")],
        F.coalesce(months, F.lit(-1.0)).alias("months"),
        months.isNull().cast("double").alias("months_missing"),
        F.coalesce(months.cast("string"), F.lit("<null>")).alias("months_text"),
        F.coalesce(F.lower(F.col("espdesc")), F.lit("")).alias("description"),
        _category("espcampus").alias("campus"),
    )


def migration_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in _CATEGORIES]
    hot = OneHotEncoder(
        inputCols=[f"{c}_i" for c in _CATEGORIES], outputCols=[f"{c}_v" for c in _CATEGORIES],
        handleInvalid="keep",
    )
    words = RegexTokenizer(inputCol="description", outputCol="words", pattern=r"\W+")
    tf = HashingTF(inputCol="words", outputCol="words_v", numFeatures=1 << 10)
    assemble = VectorAssembler(
        inputCols=[f"{c}_v" for c in _CATEGORIES] + ["months", "months_missing", "words_v"],
        outputCol="features",
    )
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=100)
    return Pipeline(stages=[*idx, hot, words, tf, assemble, lr])


def stored_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted model and return it as loaded.

    A freshly fitted one keeps a summary of its training that holds the session. Once the session
    has observed a DataFrame it can't be sent to tasks, and the model with it.
    """
    model.write().save(path)
    return PipelineModel.load(path)


def migration_flag_model(live_rows: DataFrame, crosswalk: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Fit on non-held-out labelled keys; score every live key; held-out AUC.

    Labels are the latest crosswalk entry's flag when it is exactly ``'0'`` or ``'1'``.
    Returns ``(scores, metrics)``. Features are written under ``work`` and read back, so
    training scans a plain table in each of its steps; the metrics are written there too.
    """
    feats = stored(_holdout(migration_features(live_rows)), f"{work}/features")
    labels = crosswalk_latest(crosswalk).where(F.col("fl_migrar").isin("0", "1")).select(
        F.col("cd_unidade").alias("espcampus"), F.col("cd_especialidade").alias("espcod"),
        F.col("fl_migrar").cast("double").alias("label"),
    )
    labelled = stored(feats.join(labels, ["espcampus", "espcod"]), f"{work}/labelled")
    model = stored_model(migration_pipeline().fit(labelled.where(~F.col("holdout"))), f"{work}/model")
    scored = model.transform(feats).select(
        "espcod", "espcampus", vector_to_array("probability")[1].alias("p_migrate")
    )
    held = model.transform(labelled.where("holdout"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)
    metrics = live_rows.sparkSession.createDataFrame(
        [("holdout_auc", float(auc)), ("holdout_rows", float(held.count()))], "metric string, value double"
    )
    return scored, stored(metrics, f"{work}/metrics")


def run_migration_flag_model(spark: SparkSession, root: str) -> DataFrame:
    raw = RawSource(spark, root)
    return migration_flag_model(live(state_until(raw.offering)), raw.crosswalk, work_dir(spark, "migration_flag_model"))[0]
