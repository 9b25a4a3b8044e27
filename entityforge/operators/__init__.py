"""DataFrame-level operators: versions, lookups, code maps, schema conformance, quality."""

from entityforge.operators.codes import CodeMaps
from entityforge.operators.conform import (
    BUSINESS_COLUMNS,
    BUSINESS_SCHEMA,
    ENTITY_SCHEMA,
    conform,
    stamp_load,
)
from entityforge.operators.quality import validation_report
from entityforge.operators.versions import keep_latest, latest_order, rank_versions

__all__ = [
    "BUSINESS_COLUMNS",
    "BUSINESS_SCHEMA",
    "CodeMaps",
    "ENTITY_SCHEMA",
    "conform",
    "keep_latest",
    "latest_order",
    "rank_versions",
    "stamp_load",
    "validation_report",
]
