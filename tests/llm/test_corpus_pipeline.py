"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import pytest

from corpus_pipeline import STAGES, known_language, new_lines, no_benchmark, one_of_each, run, sequences


def prose(word: str, n: int = 30) -> str:
    """Made-up text whose words all differ."""
    return " ".join(f"{word}{i}" for i in range(n))


def test_leaks_go_with_or_without_an_id_and_short_items_remove_nothing(spark, tmp_path):
    spark.createDataFrame([(1, prose("q")), (2, "Yes"), (3, "a1 a2")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{prose('a')} {prose('q')} {prose('b')}"), (None, f"{prose('c')} {prose('q')}"), (None, f"yes {prose('a')}"), (4, f"yes {prose('d')}"), (5, None)]
    kept = no_benchmark(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == set(rows[2:])


def test_language_lines_and_packing_work_on_what_they_are_given(spark):
    rows = [(1, prose("alpha"), "xx", 0), (2, prose("beta"), None, 0), (3, "123 !", "xx", 0), (4, None, None, 0), (5, f"{prose('alpha')}\nnew line", "xx", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    known = known_language(spark, docs, "")
    assert {(r.doc_id, r.lang) for r in known.collect()} == {(1, "xx"), (2, "xx"), (5, "xx")}
    lines = new_lines(spark, known, "").collect()
    assert {(r.doc_id, r.text, r.n_chars) for r in lines} == {(1, rows[0][1], len(rows[0][1])), (2, rows[1][1], len(rows[1][1])), (5, "new line", 8)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_whole_run_packs_every_kept_document_once(spark, small_dir):
    packed = run(spark, small_dir).collect()
    ends = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends.get(r.doc_id, 0)
        ends[r.doc_id] = r.start + r.length
    assert ends == {r.doc_id: r.doc_tokens for r in packed} and len(ends) > 100
    assert STAGES[-1][1] is sequences


def test_one_row_stays_of_repeated_documents(spark):
    text, other, third = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(1, text), (1, text), (2, text), (3, other), (3, other), (None, third), (None, third), (None, other), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text), (3, other), (None, third), (4, None)], key=str)
