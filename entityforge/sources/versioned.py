"""An entity target whose changes appear all at once.

Rows lie in data folders, partitioned like any target that runs share. A version is a small table
that names the partitions that belong to it and the folder that holds each. Readers take the
last committed version, so they see a change whole or not at all, and a change writes only the
partitions that it touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from entityforge.operators.conform import ENTITY_SCHEMA, conform
from entityforge.sources import storage
from entityforge.sources.sinks import RUN_PARTITIONS, write_entity

_NULL = "__HIVE_DEFAULT_PARTITION__"


def partition_name(values: Iterable) -> str:
    """Folder of a partition, from its values in the order of ``RUN_PARTITIONS``."""
    return "/".join(f"{c}={_NULL if v is None else v}" for c, v in zip(RUN_PARTITIONS, values))


def gathered(rows: DataFrame) -> DataFrame:
    """Rows of each partition in few tasks, so that they make few files."""
    return rows.hint("rebalance", *RUN_PARTITIONS)


class VersionedTarget:
    """The entity target under ``path``. One job may change it at a time; any number may read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _last(self, kind: str) -> int:
        """Number of the last committed table of a kind, 0 if there is none."""
        names = storage.list_dirs(self.spark, f"{self.path}/{kind}")
        return max((int(n) for n in names if storage.committed(self.spark, f"{self.path}/{kind}/{n}")), default=0)

    def _commit(self, kind: str, number: int, partitions: dict[str, str]) -> None:
        rows = self.spark.createDataFrame(sorted(partitions.items()), "part string, folder string")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/{kind}/{number}")

    def partitions(self, version: int | None = None) -> dict[str, str]:
        """Data folder of every partition of a version, the last one by default."""
        version = self._last("versions") if version is None else version
        if not version:
            return {}
        return {r.part: r.folder for r in self.spark.read.parquet(f"{self.path}/versions/{version}").collect()}

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """All rows of the last version, or those of the named partitions."""
        held, folders = self.partitions(), {}
        for part in held if only is None else only:
            folders.setdefault(held[part], []).append(f"{self.path}/data/{held[part]}/{part}")
        if not folders:
            return self.spark.createDataFrame([], ENTITY_SCHEMA)
        read = self.spark.read.schema(ENTITY_SCHEMA)
        rows = [conform(read.option("basePath", f"{self.path}/data/{f}").parquet(*parts), ENTITY_SCHEMA) for f, parts in folders.items()]
        return reduce(DataFrame.unionByName, rows)

    def replace(self, rows: DataFrame, dropped: Iterable[str] = ()) -> None:
        """Put ``rows`` in place of the partitions that they fall into, and drop others by name.

        Rows are written where they lie. New ones, of any partitions, go through ``gathered`` first.
        """
        folder, version = uuid.uuid4().hex, self._last("versions")
        data = f"{self.path}/data/{folder}"
        write_entity(rows, data, "error", RUN_PARTITIONS)
        held = {part: f for part, f in self.partitions(version).items() if part not in set(dropped)}
        files = self.spark.read.schema(ENTITY_SCHEMA).parquet(data).inputFiles()
        held |= {file.split(f"/{folder}/", 1)[1].rsplit("/", 1)[0]: folder for file in files}
        self._commit("versions", version + 1, held)

    def purge(self) -> None:
        """Overwrite the partitions that a later version replaced, so that no file keeps their rows.

        Each gets one file with a blank row. Whoever still reads an old version then fails, and
        reads again. What is purged is recorded; a purge cut short is done again.
        """
        last, done = self._last("versions"), self._last("purged")
        if last <= done:
            return
        current, old = self.partitions(last), {}
        for version in range(max(done, 1), last):
            for part, folder in self.partitions(version).items():
                if current.get(part) != folder:
                    old.setdefault(folder, set()).add(part)
        for folder, parts in old.items():
            values = [[None if v.endswith(_NULL) else int(v.split("=", 1)[1]) for v in p.split("/")] for p in sorted(parts)]
            blank = self.spark.createDataFrame(values, ", ".join(f"{c} long" for c in RUN_PARTITIONS))
            write_entity(conform(blank, ENTITY_SCHEMA), f"{self.path}/data/{folder}", "replace_partitions", RUN_PARTITIONS)
        self._commit("purged", last, {})
