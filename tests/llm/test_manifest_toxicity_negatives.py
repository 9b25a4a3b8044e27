"""Merkle proofs, toxicity scores and hard negatives against plain recomputations over small made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from entityforge.llm.merkle_manifest import BLOCK, folded, prove_rows, row_digest
from entityforge.llm.pu_toxicity import learn_toxicity, score_toxicity
from entityforge.llm.threshold_negatives import SortedLists, hard_negatives


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def levels(hashes: list[str]) -> list[list[str]]:
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def path(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    out = []
    for level in tree[:-1]:
        first = place - place % 3
        out.append(("".join(level[first:place]), "".join(level[place + 1 : first + 3])))
        place //= 3
    return out


def test_proofs_equal_those_of_a_plain_tree(spark):
    rows = [(i, "big", f"text {i}") for i in range(BLOCK + 300)]
    rows += [(7, "ü", "same"), (7, "ü", "same"), (None, "ü", None), (3, "", ""), (5, None, "x\ny")] + [(i, "z", "é") for i in range(4)]
    leaves = spark.createDataFrame(rows, "id long, source string, text string").withColumn("proof", F.lit("clash"))
    leaves = leaves.repartition(5).withColumn("leaf", row_digest("id", "source", "text"))
    groups: dict = {}
    for row in rows:
        values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*values)))
    trees = {name: levels([x[2] for x in sorted(groups[name])]) for name in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    top = levels([tree[-1][0] for tree in trees.values()])
    expected = sorted(
        (leaf, tree[-1][0], top[-1][0], tuple(path(tree, i) + path(top, n)))
        for n, tree in enumerate(trees.values()) for i, leaf in enumerate(tree[0])
    )
    proved = prove_rows(leaves, "source", ["id"]).withColumn("folded", folded("leaf", "proof")).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in proved) == expected
    assert all(r.folded == r.root for r in proved)


def test_changed_row_does_not_lead_to_the_root_and_no_rows_have_none(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string").withColumn("leaf", row_digest("id", "text"))
    proved = prove_rows(rows, "text", ["id"]).withColumn("folded", folded(row_digest("id", F.lit("other")), "proof"))
    assert all(r.folded != r.root for r in proved.collect())
    alone = prove_rows(rows.limit(1), "text", ["id"]).first()
    assert alone.proof == [] and alone.leaf == alone.subroot == alone.root
    assert prove_rows(rows.limit(0), "text", ["id"]).collect() == []


def test_toxic_texts_are_told_apart_on_unseen_documents(spark):
    """The words are made up; two of them stand for insults."""
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdefgh", k=6)) for _ in range(200)]
    rows = []
    for i in range(600):
        text = dice.choices(words, k=40)
        if i % 5 == 0:
            text[3:3] = dice.choices(["grumblefoot", "nincompoop"], k=2)
        rows.append((i, " ".join(text), i % 5 == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean").withColumn("score", F.lit("clash"))
    seen = docs.where("doc_id < 400")
    models = learn_toxicity(seen, seen.where("bad and doc_id % 3 > 0"), prior=0.2)
    scored = score_toxicity(docs.where("doc_id >= 400"), models).collect()
    assert len(scored) == 200 and sum((r.score >= 0.3) == r.bad for r in scored) >= 194
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "nincompoop " * 200_000), (2, "!?"), (2, "!?")], "doc_id long, text string")
    scores = [r.score for r in score_toxicity(odd, models).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[3] == scores[4] < scores[2]


def test_without_confirmed_toxic_texts_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    models = learn_toxicity(docs, docs.where("doc_id > 9"), prior=0.0)
    assert [r.score for r in score_toxicity(docs, models).collect()] == [0.0, 0.0]
    assert learn_toxicity(docs.limit(0), docs.limit(0), prior=0.5) == []


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    whole = {}
    for i, vector, label in sorted((r for r in rows if None not in r and np.isfinite(np.array(r[1], float)).all()), reverse=True):
        whole[i] = (np.floor(256 * np.array(vector, float)).astype(int), label)
    out = set()
    for anchor, (a, label) in whole.items():
        if anchor % 4:
            continue
        order = sorted((-int(a @ v), i, other) for i, (v, other) in whole.items() if i != anchor and len(v) == len(a))
        for positive, place, _ in [x for x in order if x[2] == label][:5]:
            near = [x for x in order if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive][:5]
            out |= {(anchor, place, n, x[1], -positive, -x[0]) for n, x in enumerate(near, 1)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    dice = np.random.default_rng(2)
    rows = [(i, (dice.integers(-4, 5, 6) / 8).tolist(), int(dice.integers(3))) for i in range(240)]
    rows += [(i, [0.5] * 6, i % 2) for i in range(300, 340)]  # equal vectors
    rows += [(400, None, 1), (404, [float("nan")] + [0.0] * 5, 1), (408, [None] + [0.1] * 5, 1), (412, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    rows += [(416, [1.0, 2.0], 0), (417, [1.0, 2.0], 0), (418, [1.0, 1.9], 1), (419, [-1e15, 1e15], 1)]
    rows += [rows[0], rows[4]]
    expected = plain_negatives([r for r in rows if r[1] is None or None not in r[1]])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash"))
    found = [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 4 == 0).collect()]
    assert len(found) == len(expected) > 100 and set(found) == expected
    assert hard_negatives(vectors.limit(0), F.lit(True)).collect() == []


def test_lists_are_read_no_deeper_than_needed():
    vectors = np.arange(100_000, dtype=np.int64).reshape(-1, 1)
    lists = SortedLists(np.arange(100_000), ["x"] * 100_000, vectors)
    read, scores = [], lists.scores
    lists.scores = lambda rows, anchor: read.append(len(rows)) or scores(rows, anchor)
    for sign, best in ((1, [99_999, 99_998]), (-1, [0, 1])):
        (_, ids, _), = lists.best(np.array([sign]), -1, "x", True, [(-1_000_000, 1_000_000)], 2)
        assert ids.tolist() == best
    assert sum(read) <= 200
