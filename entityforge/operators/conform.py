"""The entity schema and conformance to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 business columns of the course entity, in warehouse order.
BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("ID_CURSO", T.StringType()),
        T.StructField("CD_CURSO", T.StringType()),
        T.StructField("DS_CURSO", T.StringType()),
        T.StructField("DS_CURSO_MKT", T.StringType()),
        T.StructField("DS_TURNO", T.StringType()),
        T.StructField("DS_TURNO_PADRONIZADO", T.StringType()),
        T.StructField("DS_MODALIDADE", T.StringType()),
        T.StructField("DS_MODALIDADE_PADRONIZADO", T.StringType()),
        T.StructField("QT_DURACAO_CURSO", T.DoubleType()),
        T.StructField("QT_DURACAO_CURSO_SEMESTRE", T.DoubleType()),
        T.StructField("CD_CURSO_MEC", T.LongType()),
        T.StructField("DS_TIPO_CURSO", T.StringType()),
        T.StructField("FL_MIGRAR", T.IntegerType()),
        T.StructField("ID_SISTEMA_ORIGEM", T.LongType()),
        T.StructField("ID_UNIDADE", T.StringType()),
        T.StructField("NR_CENTRO_CUSTO", T.StringType()),
        T.StructField("CD_CONTA_CURSO", T.StringType()),
        T.StructField("CD_UNIDADE", T.StringType()),
        T.StructField("DS_COORDENADOR_CURSO", T.StringType()),
        T.StructField("TP_OPER", T.StringType()),
        T.StructField("DT_OPER", T.TimestampType()),
    ]
)
BUSINESS_COLUMNS = tuple(f.name for f in BUSINESS_SCHEMA.fields)

# Audit columns of a load: run id, load time and the load date parts used as partitions.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("ID_EXECUCAO", T.LongType()),
        T.StructField("DT_ATLZ", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
ENTITY_SCHEMA = T.StructType(BUSINESS_SCHEMA.fields + AUDIT_SCHEMA.fields)


def conform(df: DataFrame, target: T.StructType = BUSINESS_SCHEMA) -> DataFrame:
    """One projection into ``target``: cast, order, add NULL for absent columns, drop others."""
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ]
    return df.select(*cols)


def as_utc(load_ts: dt.datetime) -> dt.datetime:
    """A load time as an aware UTC datetime (naive values are taken as UTC)."""
    if load_ts.tzinfo is None:
        return load_ts.replace(tzinfo=dt.timezone.utc)
    return load_ts.astimezone(dt.timezone.utc)


def stamp_load(df: DataFrame, run_id: int, load_ts: dt.datetime) -> DataFrame:
    """Add the run id, the load time and the load date's year, month and day (UTC).

    The load time is a parameter, not the wall clock, so a rerun produces the same rows.
    """
    ts = as_utc(load_ts)
    return conform(
        df.withColumns(
            {
                "ID_EXECUCAO": F.lit(run_id).cast("bigint"),
                "DT_ATLZ": F.lit(ts),
                "year": F.lit(ts.year),
                "month": F.lit(ts.month),
                "day": F.lit(ts.day),
            }
        ),
        ENTITY_SCHEMA,
    )
