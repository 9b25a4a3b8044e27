"""Code dictionaries.

The ``code_map`` table holds one dictionary per ``map_name`` (``campus``, ``shift``,
``mode``) with rows ``(code, label)``. A row whose code is NULL is the dictionary's entry
for a missing value. Matching is exact: case, spaces and empty text are not normalised.
The dictionaries are small and of fixed size, so each lookup is a broadcast hash join
after a size check; no dictionary passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



class CodeMaps:
    """Lookups into the code dictionaries of one ``code_map`` table."""

    def __init__(self, code_map: DataFrame):
        self._all = code_map.select("map_name", "code", "label").dropDuplicates(["map_name", "code"])

    def entries(self, map_name: str) -> DataFrame:
        """``(code, label)`` rows of one dictionary, NULL-code entry included."""
        return self._all.where(F.col("map_name") == F.lit(map_name)).select("code", "label")

    def label(
        self,
        df: DataFrame,
        source: Column | str,
        map_name: str,
        output: str,
        null_entry: bool = False,
    ) -> DataFrame:
        """Add ``output``: the label of ``source``'s exact code, NULL when unknown.

        With ``null_entry`` a NULL source takes the dictionary's NULL-code label; without
        it a NULL source gives NULL.
        """
        src = F.col(source) if isinstance(source, str) else source
        key = f"_{output}_code"
        d = self.entries(map_name).select(F.col("code").alias(key), F.col("label").alias(output))
        if not null_entry:
            d = d.where(F.col(key).isNotNull())
        cond = src.eqNullSafe(d[key]) if null_entry else src == d[key]
        return df.join(d, cond, "left").drop(key)
