"""The entity builds on hand-written rows: misses, NULL keys, fan-out, ties, fallbacks."""

from __future__ import annotations

import datetime as dt

import pytest

from entityforge.plans.common import DEFAULT_LOAD_TS
from entityforge.plans.loads import load_full, load_latest_offer, load_incremental
from entityforge.sources.raw import RawSource
from tests.golden import write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return RawSource(spark, write_tables(spark, str(tmp_path_factory.mktemp("golden"))))


def _d(y, m, d, *t):
    return dt.datetime(y, m, d, *t)


def test_incremental_build(golden, tmp_path):
    stored, report = load_incremental(golden, str(tmp_path / "target"), 0, DEFAULT_LOAD_TS, batch_day=dt.date(2024, 1, 1))
    cols = ["CD_CURSO", "DS_CURSO_MKT", "DS_TURNO", "DS_TURNO_PADRONIZADO",
            "QT_DURACAO_CURSO_SEMESTRE", "CD_CURSO_MEC", "CD_UNIDADE", "DS_COORDENADOR_CURSO",
            "TP_OPER", "DT_OPER"]
    got = sorted(
        (tuple(r) for r in stored.select(*cols).collect()), key=lambda r: (r[0], r[1] or "")
    )
    assert got == [
        ("101", "Law", "M", "MORNING", 8.0, 9001, "U1", "Coord 2", "I", _d(2020, 4, 1)),
        ("102", None, None, None, 9.0, None, "U1", None, "U", _d(2020, 3, 5, 8)),
        ("103", None, None, "UNKNOWN", None, None, None, None, "I", None),
        ("104", "Nursing", "N", "NIGHT", 2.0, 9004, "U2", None, "D", _d(2020, 3, 7)),
        ("104", "Nursing II", "N", "NIGHT", 2.0, 9004, "U2", None, "D", _d(2020, 5, 1)),
    ]
    keys = {r["CD_CURSO"]: (r["ID_CURSO"], r["ID_UNIDADE"]) for r in stored.collect()}
    assert keys["101"] == ("7f1f2ddbec4b2d69d73a387071677683", "f3fe0f139ce4b4817fdbf2c43d5b8afd")
    assert keys["103"][1] == "c81e728d9d4c2f636f067f89cc14862c"
    rep = {r["table_name"]: r for r in report.collect()}
    assert rep["offering"]["rows"] == 4 and rep["entity"]["rows"] == 5
    assert rep["entity"]["surplus_rows"] == 1


def test_full_build(golden, tmp_path):
    out = load_full(golden, str(tmp_path / "full"))
    rows = out.collect()
    assert len(rows) == 6
    assert {r["TP_OPER"] for r in rows} == {"I"}
    assert sorted(r["DS_COORDENADOR_CURSO"] or "" for r in rows if r["CD_CURSO"] == "101") == ["Coord 1", "Coord 2"]
    r102 = [r for r in rows if r["CD_CURSO"] == "102"][0]
    assert r102["DS_TURNO"] == "" and r102["DS_TURNO_PADRONIZADO"] is None
    r103 = [r for r in rows if r["CD_CURSO"] == "103"][0]
    assert r103["DS_TURNO_PADRONIZADO"] is None and r103["DT_OPER"] is None
    assert [r["DT_OPER"] for r in rows if r["CD_CURSO"] == "104"] == [_d(2020, 3, 7)] * 2
    with pytest.raises(Exception):
        load_full(golden, str(tmp_path / "full"))


def test_latest_offer_falls_back_and_breaks_ties(golden, tmp_path):
    out = load_latest_offer(golden, str(tmp_path / "b"), 0, DEFAULT_LOAD_TS)
    got = sorted(
        tuple(r) for r in out.select(
            "ID_CURSO", "CD_CURSO", "DS_CURSO", "DS_MODALIDADE_PADRONIZADO", "ID_UNIDADE",
            "TP_OPER", "DT_OPER").collect()
    )
    assert got == sorted([
        ("0ea243f792fcb06b7351c5b279b26f60", "10", "New name", "ON_SITE", "-2", "U", _d(2020, 4, 1)),
        ("0a8b41d935f139c1ee52a918ab88736a", "10", "New name", "REMOTE", "-2", "U", _d(2020, 3, 1)),
    ])
