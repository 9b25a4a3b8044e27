"""Hand-written raw tables with NULL keys, lookup misses, duplicates, ties and bad text.

All rows are made up for the tests: they exercise each rule of the entity builds on a few
rows whose expected results are worked out by hand.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from entityforge.sources.raw import RAW_SCHEMAS

CODE_MAP = [
    ("campus", "C1", "U1"), ("campus", "C2", "U2"),
    ("shift", "M", "MORNING"), ("shift", "N", "NIGHT"), ("shift", None, "UNKNOWN"),
    ("mode", "P", "ON_SITE"), ("mode", "E", "REMOTE"), ("mode", None, "UNKNOWN"),
]


def _offering(espcod, campus, curcod, turno, modalidade, duracao, mec, tp_oper, dt_atlz):
    return {
        "espcod": espcod, "espcampus": campus, "curcod": curcod, "espdesc": f"Course {espcod}",
        "espturno": turno, "espmodalidade": modalidade, "espduracao": duracao, "espcodmec": mec,
        "sist_orig": "A", "tp_oper": tp_oper, "dt_atlz": dt_atlz, "batch_date": "2024-01-01",
    }


# Course codes K1, K2, K9 of the hand-written case are numbered 1, 2, 9; coordinators
# R1, R2, R9 are 11, 12, 19.
TABLES = {
    "offering": [
        _offering(101, "C1", 1, "M", "P", "48", "9001", "I", "03/04/2020 10:11:12.123"),
        _offering(102, "C1", 2, "", "E", "49", "", "U", "03/05/2020 08:00:00"),
        _offering(103, "C9", 9, None, "X", None, "abc", "I", "junk"),
        _offering(104, "C2", None, "N", "P", "7.5", "9004", "D", "03/07/2020 00:00:00"),
    ],
    "crosswalk": [
        {"cd_unidade": "C1", "cd_especialidade": 101, "ds_especialidade_mkt": "Law", "fl_migrar": "1",
         "dt_insr": "04/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"cd_unidade": "C2", "cd_especialidade": 102, "ds_especialidade_mkt": "Wrong campus", "fl_migrar": "1",
         "dt_insr": "06/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"cd_unidade": "C2", "cd_especialidade": 104, "ds_especialidade_mkt": "Nursing", "fl_migrar": "0",
         "dt_insr": "01/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"cd_unidade": "C2", "cd_especialidade": 104, "ds_especialidade_mkt": "Nursing II", "fl_migrar": "1",
         "dt_insr": "05/01/2020 00:00:00", "batch_date": "2024-01-01"},
    ],
    "course_a": [
        {"curcod": 1, "corcod": 11, "tp_oper": "I", "dt_atlz": "01/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"curcod": 1, "corcod": 12, "tp_oper": "U", "dt_atlz": "02/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"curcod": 2, "corcod": 19, "tp_oper": "I", "dt_atlz": "01/01/2020 00:00:00", "batch_date": "2024-01-01"},
    ],
    "coordinator": [
        {"corcod": 11, "cornomechefe": "Coord 1", "tp_oper": "I", "dt_atlz": "01/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"corcod": 12, "cornomechefe": "Coord 2", "tp_oper": "I", "dt_atlz": "01/01/2020 00:00:00", "batch_date": "2024-01-01"},
    ],
    "course_b": [
        {"ecur_cd": 10, "ecur_nm": "Old name", "ecur_tp_turno": "M", "tpcs_cd": 1, "tp_oper": "I", "dt_atlz": "01/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"ecur_cd": 10, "ecur_nm": "New name", "ecur_tp_turno": "N", "tpcs_cd": 1, "tp_oper": "U", "dt_atlz": "02/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"ecur_cd": 10, "ecur_nm": "Unknown type", "ecur_tp_turno": "N", "tpcs_cd": 9, "tp_oper": "U", "dt_atlz": "09/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"ecur_cd": 20, "ecur_nm": "No module", "ecur_tp_turno": "M", "tpcs_cd": 1, "tp_oper": "I", "dt_atlz": "01/01/2020 00:00:00", "batch_date": "2024-01-01"},
    ],
    "course_type": [
        {"tpcs_cd": 1, "tpcs_ds": "Degree", "tp_oper": "I", "dt_atlz": "01/01/2019 00:00:00", "batch_date": "2024-01-01"},
    ],
    "course_module": [
        {"modu_cd": 1, "ecur_cd": 10, "tp_oper": "I", "dt_atlz": "03/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"modu_cd": 2, "ecur_cd": 10, "tp_oper": "I", "dt_atlz": "04/01/2020 00:00:00", "batch_date": "2024-01-01"},
    ],
    "module_history": [
        {"tpof_cd": 1, "modu_cd": 1, "tp_oper": "I", "dt_atlz": "01/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"tpof_cd": 1, "modu_cd": 2, "tp_oper": "I", "dt_atlz": "01/01/2020 00:00:00", "batch_date": "2024-01-01"},
        {"tpof_cd": 2, "modu_cd": 1, "tp_oper": "I", "dt_atlz": None, "batch_date": "2024-01-01"},
    ],
    "offer_type": [
        {"tpof_cd": 1, "tpof_ds": "P", "tp_oper": "I", "dt_atlz": "01/01/2019 00:00:00", "batch_date": "2024-01-01"},
        {"tpof_cd": 2, "tpof_ds": "E", "tp_oper": "I", "dt_atlz": "01/01/2019 00:00:00", "batch_date": "2024-01-01"},
    ],
}


def write_tables(spark: SparkSession, root: str) -> str:
    """Write the hand-written tables as Parquet under ``root``; return ``root``."""
    import datetime as dt

    for name, cols in RAW_SCHEMAS.items():
        ddl = ", ".join(f"{c} {t}" for c, t in cols)
        if name == "code_map":
            rows = CODE_MAP
        else:
            rows = []
            for r in TABLES[name]:
                row = []
                for c, t in cols:
                    v = r.get(c)
                    if t == "date" and v is not None:
                        v = dt.date.fromisoformat(v)
                    row.append(v)
                rows.append(tuple(row))
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
