"""Text operators against plain recomputations over small made-up rows, odd ones included."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from entityforge.llm import circulant_minhash, decontaminate, harmonic_packing, line_dedup
from entityforge.llm.circulant_minhash import near_duplicates
from entityforge.llm.decontaminate import benchmark_leaks
from entityforge.llm.harmonic_packing import WordIds, cuts, pack
from entityforge.llm.kd_shards import kd_shards
from entityforge.llm.language_id import identify_language, labelled_samples
from entityforge.llm.line_dedup import drop_repeated_lines
from entityforge.llm.subword_lattice import WORD_START, Lattice, lattice_scores
from entityforge.llm.words import NOT_WORD, words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component long, score int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    """Invented sentences; no real text."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "tes", "ur", "von"], rng.integers(1, 5))) for _ in range(words))


def near_copy(seed: int, words: int, changed: int) -> str:
    text = prose(seed, words).split()
    text[changed] = "zzz"
    return " ".join(text)


TEXTS = [
    None, "", " \n\t ", "one", "one", "ONE", "Ünï çødé ﬁ 漢字 🙂", "a\x00b c", "\n\n", "...",
    *[prose(s, 40) for s in range(12)], prose(3, 40), near_copy(3, 40, 7), near_copy(3, 40, 20), near_copy(3, 40, 35),
    prose(50, 6000), "x" * 20_000, prose(5, 40) + "\n" + prose(6, 40) + "\n" + prose(99, 20),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like the operators' own ones are there to clash."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or ""), 7, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None, size: int) -> frozenset:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset([tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else []))


def smallest_linked(sets: list[frozenset]) -> list[int]:
    """Smallest index reachable over pairs of sets that share 80 percent of their union."""
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    found, before = list(range(len(sets))), None
    while found != before:
        before = list(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("block_bytes", [1 << 21, 3000])
def test_a_large_group_around_the_threshold_loses_no_link(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(circulant_minhash, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(circulant_minhash, "PIONEERS", 3)
    rng, texts = np.random.default_rng(5), []
    for n in range(150):
        text = prose(8, 60).split()
        for place in rng.choice(60, 2 + n % 4, replace=False):
            text[place] = f"w{rng.integers(1000)}"
        texts.append(" ".join(text))
    expected = smallest_linked([shingle_set(t, 2) for t in texts])
    assert 10 < len(set(expected)) < 140
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=2)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == expected


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, size):
    sets = [shingle_set(t, size) for t in TEXTS]
    expected = smallest_linked(sets)
    found = {r.doc_id: r for r in near_duplicates(docs, shingle_words=size).collect()}
    assert [found[i].component_id for i in range(len(sets))] == expected
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_repeated_lines_go_and_the_earliest_stays(spark):
    line, other = prose(1, 12), prose(2, 12)
    rows = [
        (1, f"{line}\n{other}"), (2, f"{line.upper()}!\nnew words in here"), (3, near_copy(1, 12, 4)), (4, line), (5, None), (6, ""),
        (7, f"}}\n}}\n{' '.join(line.split()[1:])}"), (8, prose(1, 6)), (9, prose(1, 6) + " more"),
    ]
    out = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {
        1: (rows[0][1], 0), 2: ("new words in here", 1), 3: (None, 1), 4: (None, 1), 5: (None, 0), 6: ("", 0), 7: ("}\n}", 1),
        8: (rows[7][1], 0), 9: (rows[8][1], 0),
    }


def test_exact_repeats_go_at_any_length_and_in_any_script(spark):
    rows = [(1, "Menu\n这是一个很长的句子\n*\n—\n7"), (2, "menu:\n这是一个很长的句子\n*\n—\nnew"), (3, "7\nRead more"), (4, "read more\n。")]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.lines_removed) for r in out] == [(rows[0][1], 0), ("*\n—\nnew", 2), ("Read more", 1), ("。", 1)]


def test_rows_with_one_id_or_none_lose_only_what_repeats(spark):
    first, second, third = prose(1, 12), prose(2, 12), prose(3, 12)
    rows = [
        (1, f"{first}\n{second}"), (2, f"new\n{first}"), (2, "alone\nonly here"), (2, f"x\n{second}"),
        (2, None), (None, f"y\n{third}"), (None, "z\nonly there"), (None, f"{third}\n{first}"),
    ]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    found = sorted((r.doc_id or 0, r.text or "") for r in out)
    assert found[3:] == [(1, rows[0][1]), (2, ""), (2, "alone\nonly here"), (2, "new"), (2, "x")]
    assert (0, "z\nonly there") in found and sum(text.count(third) for _, text in found) == 1 and sum(text.count(first) for _, text in found) == 1


def test_benchmark_passages_are_found_anywhere_and_clean_texts_are_not(spark):
    item, long_item = prose(7, 30), prose(8, 70)
    changed = near_copy(8, 70, 12)
    rows = [
        (1, f"{prose(20, 33)} {item} {prose(21, 9)}"), (2, prose(22, 500)), (3, f"{prose(23, 5)} {item.upper().replace(' ', ', ')}."),
        (4, f"{prose(24, 17)} {changed}"), (5, " ".join(item.split()[:12])), (6, None), (7, ""),
    ]
    items = spark.createDataFrame([(1, item), (2, long_item), (3, None), (4, ""), (5, "two words")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(1, 1, 33), (3, 1, 5), (4, 2, 17)]
    assert benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items.limit(0)).count() == 0


def test_benchmark_passages_are_found_with_edits_at_both_ends(spark):
    rows, items = [], []
    for i in range(12):
        text = prose(100 + i, 110).split()
        items.append((i, " ".join(text)))
        text[9 + i % 4] = text[98 - i % 5] = "zzz"
        rows.append((i, f"{prose(200 + i, 11 + i)} {' '.join(text)} {prose(300 + i, 40)}"))
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found.collect()) == [(i, i, 11 + i) for i in range(12)]


def test_an_item_listed_twice_is_found_like_any_other(spark, monkeypatch):
    item = prose(31, 59)
    docs = spark.createDataFrame([(1, f"{prose(32, 8)} {near_copy(31, 59, 30)} {prose(33, 8)}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, item.upper()), (3, prose(34, 20))], "item_id long, text string")
    for size in (1 << 22, 300):
        monkeypatch.setattr(decontaminate, "TEXT_A_PASS", size)
        found = sorted((r.item_id, r.start_word, round(r.similarity, 4)) for r in benchmark_leaks(docs, items).collect())
        assert found == [(1, 8, 0.8333), (2, 8, 0.8333)]


def test_short_items_and_those_without_spaces_are_found(spark):
    rows = [(1, "前置き。これは長い問題文の例です。終わり"), (2, "It has two  Words, twice: two words"), (3, "two new words"), (4, "答え"), (5, "ต้นไม้ใหญ่มาก")]
    items = [(1, "これは長い問題文の例です"), (2, "two words"), (3, "答え"), (4, "ไม้ใหญ่")]
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found.collect()) == [(1, 1, 4), (2, 2, 2), (4, 3, 0), (5, 4, 3)]


def test_packed_pieces_give_back_every_document(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces, sequences = Tokenizer.from_file(path), {}, {}
    for r in pack(docs, path, 2, capacity=256).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(TEXTS):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces.pop(i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == r.sequence_length <= 256
    assert not pieces


def test_cuts_fill_their_slots():
    for length in range(1, 9000, 7):
        parts = cuts(length, 4096)
        assert sum(n for n, _ in parts) == length and all(n * k <= 4096 for n, k in parts)


def test_shards_are_near_equal_and_keep_equal_texts_together(spark):
    texts = [prose(s, 5 + s % 60) for s in range(1200)] + [prose(1, 300)] * 20 + [None, ""]
    docs = spark.createDataFrame([(i, t, None if i % 9 else i) for i, t in enumerate(texts)], "doc_id long, text string, x long")
    rows = kd_shards(docs, {"doc_id": F.col("doc_id"), "x": F.col("x")}, shards=5).collect()
    size, slots, where = Counter(), {}, {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        where.setdefault(text, set()).add(r.shard)
    assert len(rows) == len(texts) and sorted(size) == list(range(5))
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in where.values())


def test_languages_are_told_apart_on_texts_not_learned_from(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ech"]}  # two invented languages
    rng, rows = np.random.default_rng(4), []
    for i in range(80):
        lang = "aa" if i % 2 else "bb"
        text = " ".join("".join(rng.choice(syllables[lang], rng.integers(1, 4))) for _ in range(30))
        rows.append((i, text, lang if i < 40 else None))
    rows += [(80, None, "aa"), (81, "12 %", "aa"), (82, "", None), (83, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    out = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, labelled_samples(docs)).collect()}
    assert all(out[i][0] == ("aa" if i % 2 else "bb") and 0 < out[i][1] <= 1 for i in range(40, 80))
    assert [out[i] for i in (80, 81, 82)] == [("und", 0.0)] * 3 and out[83][0] in ("aa", "bb")
    assert {r.lang_pred for r in identify_language(docs, ()).collect()} == {"und"}


def test_lattice_sums_over_all_segmentations():
    pieces = [WORD_START, "a", "b", "ab", WORD_START + "a", "ba"]
    share = np.array([[0.2, 0.1, 0.2, 0.1, 0.3, 0.1]])
    lattice, p = Lattice(pieces, np.log(share), math.log(1e-3)), dict(zip(pieces, share[0]))

    def total(text: str) -> float:
        return 1.0 if not text else sum(p[text[:n]] * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in p)

    words = ["a", "ab", "aba", "abba", "bab"]
    assert np.allclose(np.exp(lattice.likelihoods(words))[:, 0], [total(WORD_START + w) for w in words])
    used = lattice.expected(["ab"], np.ones((1, 1)))[0]
    ways = {(0, 3): p[WORD_START] * p["ab"], (4, 2): p[WORD_START + "a"] * p["b"], (0, 1, 2): p[WORD_START] * p["a"] * p["b"]}
    assert np.allclose(used, [sum(w for k, w in ways.items() if i in k) / sum(ways.values()) for i in range(6)])


def test_likelihoods_count_all_training_tokens(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = [[*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in TEXTS]
    seen = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    n, v = sum(seen.values()), len(seen)
    for r in lattice_scores(docs, F.col("doc_id") % 4 != 0, model, F.col("lang")).collect():
        mine = tokens[r.doc_id]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 4 != 0, len(mine), sum(seen[w] > 0 for w in mine), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in mine))
        assert math.isfinite(r.score) and r.score < 0


def test_empty_tables_give_empty_results(empty):
    folder = os.environ["TOKENIZER_DIR"]
    assert near_duplicates(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0
    assert pack(empty, os.path.join(folder, "word_bpe_49k.json"), 2).count() == 0
    assert kd_shards(empty, {"doc_id": F.col("doc_id")}, shards=8).count() == 0
    assert labelled_samples(empty) == () and identify_language(empty, (("en", "some words"),)).count() == 0
    assert lattice_scores(empty, F.lit(True), os.path.join(folder, "piece_bpe_32k.model")).count() == 0


def test_lines_of_a_large_batch_are_removed_a_stretch_at_a_time():
    line = "word " * 9 + "end"
    text = "\n".join([line] * (line_dedup.LINE_BYTES // len(line) // 2))
    gone = [{"line": 1, "hash": int(line_dedup.line_hashes(words_of(pa.array([line]), NOT_WORD))[0].view(np.int64)[0])}]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(8)), "text": [text] * 8, "_gone": [gone, None] * 4})
    parts = list(line_dedup._without("text")(iter([batch])))
    assert len(parts) >= 4 and all(p.column("text").nbytes <= 1.1 * line_dedup.LINE_BYTES for p in parts)
    found = pa.Table.from_batches(parts).to_pydict()
    assert found["doc_id"] == list(range(8)) and found["lines_removed"] == [1, 0] * 4
    assert [len(t) for t in found["text"]] == [len(text) - len(line) - 1, len(text)] * 4


def test_a_word_is_tokenised_once_for_all_its_spellings():
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made up: marks that join small letters only, and an added token in both cases.
    texts = ["Harbour HARBOUR harbour", "J\u030c j\u030c H\u0331 I\u0307 \u00c9T\u00c9", "<|ENDOFTEXT|> x", "<|endoftext|> X", None]
    for some in (texts[:1], texts[1:2], texts[2:3], texts):
        ids, bounds = words.encode(pa.array(some, pa.string()))
        for i, text in enumerate(some):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids
        if some == texts[:1]:
            assert len(words.hashes) == 2  # the word and the end


def test_repeating_words_are_kept_when_memory_is_full(monkeypatch):
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(harmonic_packing, "WORDS_KEPT", 8)
    for text in ("one two three four", "one two", "five six seven eight nine"):
        ids, _ = words.encode(pa.array([text]))
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(words.hashes) == 1 + 2 + 5
    learned = []
    monkeypatch.setattr(words, "_tokenise", learned.append)
    assert len(words.encode(pa.array(["two one"]))[0]) == 2 and not learned


def test_lines_with_a_letter_or_digit_are_told_from_marks():
    lines = ["a", "--- 7", "{ }", "", "\u00e9", "\u2014", "\u2014x\u2014", "\u2014 \u4e2d", "\u2026 \u2014", "\u00e9t\u00e9 \u2014"]
    found = line_dedup.with_text(line_dedup.lines_of(pa.array(["\n".join(lines)]))[0])
    assert found.tolist() == [any(map(str.isalnum, line)) for line in lines]
