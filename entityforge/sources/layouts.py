"""Reading files that landed in different layouts through one declared schema.

A folder collects deliveries for years, while columns are added, renamed in case, reordered or
stored as another type. Files are grouped by the schema in their footers, each group is read as it
is, and its columns are brought to the declared ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Footers read at once.
READERS = 32


def file_layouts(spark: SparkSession, files: Iterable[str]) -> dict[str, list[str]]:
    """Files by the schema text in their footers. Only footers are read, a few kilobytes a file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def schema_of(file: str) -> str:
        path = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(path)
        try:
            return reader.getFooter().getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    files, found = sorted(files), {}
    with ThreadPoolExecutor(READERS) as pool:
        for file, schema in zip(files, pool.map(schema_of, files)):
            found.setdefault(schema, []).append(file)
    return found


def _as_declared(stored: T.StructField, field: T.StructField) -> Column:
    """The stored column in its declared type; a value that would change or be lost fails the job."""
    value = F.col(f"`{stored.name}`")
    if stored.dataType == field.dataType:
        return value.alias(field.name)
    typed = value.try_cast(field.dataType)
    fits = typed.isNotNull()
    if not isinstance(stored.dataType, T.StringType):
        fits = fits & typed.try_cast(stored.dataType).eqNullSafe(value)
    problem = F.concat(F.lit(f"column {field.name}: '"), value.cast("string"), F.lit(f"' is no {field.dataType.simpleString()}"))
    return F.when(value.isNull() | fits, typed).otherwise(F.raise_error(problem).cast(field.dataType)).alias(field.name)


def conform_layout(df: DataFrame, declared: T.StructType, required: Sequence[str] = (), where: str = "the table") -> DataFrame:
    """``df`` with the declared columns: names match in any case, absent ones are NULL, others are dropped.

    Fails if a required column is missing, or on reading a value that doesn't fit; both name the column.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    missing = [c for c in required if c.lower() not in stored]
    if missing:
        raise ValueError(f"{where} lacks required columns {missing}")
    return df.select(
        *[
            _as_declared(stored[f.name.lower()], f) if f.name.lower() in stored else F.lit(None).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def read_layouts(spark: SparkSession, folder: str, declared: str, required: Sequence[str] = ()) -> DataFrame:
    """All Parquet files under ``folder``, whatever their layout, with the columns of ``declared``."""
    schema = T.StructType.fromDDL(declared)
    files = spark.read.option("recursiveFileLookup", "true").schema(schema).parquet(folder).inputFiles()
    parts = [
        conform_layout(spark.read.parquet(*same), schema, required, same[0]) for same in file_layouts(spark, files).values()
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
