"""SQL text (DuckDB dialect) of the column rules, used to state query results in SQL.

Each helper returns an expression over a column name; the result SQL of a query is
assembled from them so that the rules read the same as in ``entityforge.functions``.
"""

from __future__ import annotations


def time_sql(c: str) -> str:
    """Change time of text column ``c``: exact shape, valid calendar, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, "
        r"'\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d(\.\d{3}|\.\d{6})?') "
        f"THEN try_strptime({c}, ['%m/%d/%Y %H:%M:%S.%f', '%m/%d/%Y %H:%M:%S']) END)"
    )


# White space as the library counts it: ASCII spaces and controls and Unicode separators.
_SPACE = r"[\s\p{Z}\x{0B}\x{85}]"


def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def dec_sql(c: str) -> str:
    """Plain decimal text as double, else NULL."""
    t = trim_sql(c)
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?\d+(\.\d+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


def int_sql(c: str) -> str:
    """Plain integer text as BIGINT (NULL on overflow), else NULL."""
    t = trim_sql(c)
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?\d+') THEN TRY_CAST({t} AS BIGINT) END)"


def blank_sql(c: str) -> str:
    """True when text is empty or only white space."""
    return f"(NOT regexp_matches({c}, '[^{_SPACE[1:-1]}]'))"


def unblank_sql(c: str) -> str:
    """NULL for blank text, else the text unchanged."""
    return f"(CASE WHEN NOT {blank_sql(c)} THEN {c} END)"


def semesters_sql(months: str) -> str:
    return f"CAST(ceil({months} / 6.0) AS DOUBLE)"


def md5_sql(*parts: str) -> str:
    """MD5 hex of the non-NULL parts joined by '-'."""
    return f"md5(concat_ws('-', {', '.join(f'CAST({p} AS VARCHAR)' for p in parts)}))"


def label_sql(map_name: str, c: str, null_entry: bool = False) -> str:
    """Scalar subquery: label of ``c`` in dictionary ``map_name`` (exact code match)."""
    cond = f"m.code IS NOT DISTINCT FROM {c}" if null_entry else f"m.code = {c}"
    return f"(SELECT any_value(m.label) FROM code_map m WHERE m.map_name = '{map_name}' AND {cond})"


def ts_literal(ts) -> str:
    return f"TIMESTAMP '{ts.strftime('%Y-%m-%d %H:%M:%S')}'"


def latest_sql(
    source: str,
    keys: list[str],
    order: list[str],
    rest: list[str],
    select: str = "*",
) -> str:
    """Rows ranked first per key by ``order`` then by ``rest`` ascending (NULL last).

    ``source`` is a table or a parenthesised query; ``select`` the projection of the kept row.
    """
    full = order + [f"{c} ASC NULLS LAST" for c in rest]
    return (
        f"SELECT {select} FROM (SELECT s.*, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY {', '.join(full)}) AS _rn FROM {source} s) WHERE _rn = 1"
    )
