"""Reading raw source tables and writing the partitioned entity target."""

from entityforge.sources.raw import RAW_TABLES, RawSource, read_batch, read_table
from entityforge.sources.sinks import (
    ENTITY_PARTITIONS,
    RUN_PARTITIONS,
    read_entity,
    run_filter,
    write_entity,
)
from entityforge.sources.workspace import work_dir

__all__ = [
    "ENTITY_PARTITIONS",
    "RAW_TABLES",
    "RUN_PARTITIONS",
    "RawSource",
    "read_batch",
    "read_entity",
    "read_table",
    "run_filter",
    "work_dir",
    "write_entity",
]
