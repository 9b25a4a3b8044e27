"""Raw landing tables of the two source systems.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files, optionally
partitioned by ``batch_date``). Reads are lazy: column pruning and filters on
``batch_date`` reach the Parquet scan, so a batch read touches only that batch's files or
row groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns every reader of a table relies on; a file missing one of them is rejected.
RAW_TABLES: dict[str, tuple[str, ...]] = {
    "offering": ("espcod", "espcampus", "tp_oper", "dt_atlz", "batch_date"),
    "crosswalk": ("cd_unidade", "cd_especialidade", "dt_insr", "batch_date"),
    "course_a": ("curcod", "tp_oper", "dt_atlz", "batch_date"),
    "coordinator": ("corcod", "tp_oper", "dt_atlz", "batch_date"),
    "course_b": ("ecur_cd", "tpcs_cd", "tp_oper", "dt_atlz", "batch_date"),
    "course_module": ("modu_cd", "ecur_cd", "tp_oper", "dt_atlz", "batch_date"),
    "module_history": ("tpof_cd", "modu_cd", "tp_oper", "dt_atlz", "batch_date"),
    "offer_type": ("tpof_cd", "tpof_ds", "tp_oper", "dt_atlz", "batch_date"),
    "course_type": ("tpcs_cd", "tpcs_ds", "tp_oper", "dt_atlz", "batch_date"),
    "code_map": ("map_name", "code", "label"),
}

# Declared columns of the raw tables as delivered: codes and keys are 64-bit integers,
# everything else is text except the landing day.
_L, _S, _D = "bigint", "string", "date"
RAW_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "offering": (
        ("espcod", _L), ("espcampus", _S), ("curcod", _L), ("espdesc", _S),
        ("espdescexibicao", _S), ("espturno", _S), ("espmodalidade", _S), ("espduracao", _S),
        ("espduracaomaxima", _S), ("esptipo", _S), ("espcodmec", _S), ("sgcustcodigoctb", _S),
        ("sgcontcodigoctb", _S), ("sist_orig", _S), ("tp_oper", _S), ("dt_atlz", _S),
        ("batch_date", _D),
    ),
    "crosswalk": (
        ("cd_unidade", _S), ("cd_especialidade", _L), ("ds_especialidade_mkt", _S),
        ("ds_turno", _S), ("ds_modalidade", _S), ("fl_migrar", _S), ("dt_insr", _S),
        ("batch_date", _D),
    ),
    "course_a": (
        ("curcod", _L), ("corcod", _L), ("curdesc", _S), ("tp_oper", _S), ("dt_atlz", _S),
        ("batch_date", _D),
    ),
    "coordinator": (
        ("corcod", _L), ("cornomechefe", _S), ("tp_oper", _S), ("dt_atlz", _S), ("batch_date", _D),
    ),
    "course_b": (
        ("ecur_cd", _L), ("ecur_nm", _S), ("ecur_tp_turno", _S), ("tpcs_cd", _L), ("tp_oper", _S),
        ("dt_atlz", _S), ("batch_date", _D),
    ),
    "course_module": (
        ("modu_cd", _L), ("ecur_cd", _L), ("tp_oper", _S), ("dt_atlz", _S), ("batch_date", _D),
    ),
    "module_history": (
        ("tpof_cd", _L), ("modu_cd", _L), ("tp_oper", _S), ("dt_atlz", _S), ("batch_date", _D),
    ),
    "offer_type": (
        ("tpof_cd", _L), ("tpof_ds", _S), ("tp_oper", _S), ("dt_atlz", _S), ("batch_date", _D),
    ),
    "course_type": (
        ("tpcs_cd", _L), ("tpcs_ds", _S), ("tp_oper", _S), ("dt_atlz", _S), ("batch_date", _D),
    ),
    "code_map": (("map_name", _S), ("code", _S), ("label", _S)),
}

# Column holding each versioned table's change time text.
TIME_COLUMN = {name: ("dt_insr" if name == "crosswalk" else "dt_atlz") for name in RAW_TABLES}

SOURCE_A = ("offering", "crosswalk", "course_a", "coordinator")
SOURCE_B = ("course_b", "course_type", "course_module", "module_history", "offer_type")
VERSIONED = SOURCE_A + SOURCE_B


def declared(name: str) -> str:
    """A raw table's declared columns and types."""
    return ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[name])


def read_table(spark: SparkSession, path: str, required: Iterable[str] = (), schema: str | None = None) -> DataFrame:
    """Read a Parquet table and fail early when a required column is missing.

    With ``schema`` the table has exactly these columns: others are not read, an absent one is
    NULL, and a stored type that doesn't fit fails when the column is read.
    """
    df = spark.read.parquet(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns {missing}")
    return spark.read.schema(schema).parquet(path) if schema else df


def read_batch(df: DataFrame, batch_day: dt.date | str) -> DataFrame:
    """Rows of one landed batch. The filter prunes partitions or Parquet row groups."""
    day = batch_day if isinstance(batch_day, dt.date) else dt.date.fromisoformat(batch_day)
    return df.where(F.col("batch_date") == F.lit(day))


class RawSource:
    """The raw tables under one root folder, read on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), RAW_TABLES[name], declared(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
