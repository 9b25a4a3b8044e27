"""Language-model scores of documents: marginal likelihood over all subword segmentations."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityforge.llm.words import mix, pieces_of, powers, slices, words_of

#: The most frequent words, at most so many, are sent to every worker; the others are joined.
HEAD_WORDS = 1 << 19
#: Kinds of text that are told apart, besides one for all others.
KINDS = 7
#: Share of new tokens that the model expects to be ends of texts.
NEW_END = 0.001
#: Share of pieces that are bytes of characters outside the vocabulary.
UNKNOWN = 1e-4
#: Rounds in which the scores of the pieces are fitted.
ROUNDS = 4
WORD_START = "▁"
COUNT_BYTES = 1 << 23


class Totals(NamedTuple):
    """Counts over the training texts, and for each kind of text: tokens, distinct tokens, texts, discount."""

    tokens: int
    distinct: int
    texts: int
    by_kind: np.ndarray

    def base(self, count):
        """log10 of the add-one share of a token that was seen ``count`` times."""
        return np.log10((np.asarray(count) + 1) / (self.tokens + self.distinct + 1))

    def score(self, count, new):
        """log10 probability of tokens in each kind of text, from their counts there.

        A seen token has its discounted share. The discounts, and one count more, are spread over all
        tokens: half by the share in all training texts, half by ``new``, a distribution over words.
        """
        tokens, distinct, _, discount = self.by_kind.T
        anywhere = count.sum(axis=1, keepdims=True) / self.tokens if self.tokens else new
        spread = (discount * distinct + 1) * (anywhere + new) / 2
        return np.log10(np.maximum((np.maximum(count - discount, 0) + spread) / (tokens + 1), 1e-300))


def _count(kinds: int):
    """Distinct words of each stretch of text, with their counts in the training texts of each kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNT_BYTES):
                words = words_of(part.column("text"))
                kind = np.repeat(part.column("kind").to_numpy(), np.diff(words.offsets))
                hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                seen = np.bincount(which * (kinds + 1) + kind + 1, minlength=len(hashes) * (kinds + 1))
                text = pieces_of(words.data, words.starts[first], words.ends[first]).cast(pa.large_string()).cast(pa.string())
                counts = seen.reshape(-1, kinds + 1).T[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), text, *map(pa.array, counts)], ["hash", "word", *(f"s{k}" for k in range(kinds))]
                )

    return run


class Lattice:
    """All segmentations of words into the pieces of a vocabulary, for many words at a time.

    Words of one length are handled together: pieces are found by the hash of each stretch of
    characters, and every step of a recursion is one operation over all these words.
    """

    GROUP = 4096

    def __init__(self, pieces: list[str], scores: np.ndarray, unknown: float):
        self.unknown = unknown
        self.fit(scores)
        self.longest = max(map(len, pieces))
        self.slots = np.full((1 << 20) + 64, -1, np.int32)
        self.hashes = np.array([self._prefix(_points(p))[-1] for p in pieces], np.uint64)
        self.probes = 1
        for i, h in enumerate(mix(self.hashes)):
            at = first = int(h >> np.uint64(44))
            while self.slots[at] >= 0:
                at += 1
            self.slots[at] = i
            self.probes = max(self.probes, at - first + 1)
        self.hashes = np.append(self.hashes, np.uint64(0))

    def fit(self, scores: np.ndarray) -> None:
        """Set the log probabilities of the pieces, a row for each kind of text."""
        self.scores = np.pad(scores, ((0, 0), (0, 1)), constant_values=-np.inf)

    @staticmethod
    def _prefix(points: np.ndarray) -> np.ndarray:
        """Hashes of the first 0, 1, 2 ... characters along the last axis."""
        up = powers(points.shape[-1] + 1)[0][:-1]
        out = np.zeros((*points.shape[:-1], points.shape[-1] + 1), np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * up, axis=-1, out=out[..., 1:])
        return out

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, -1 for none."""
        at, found = (mix(hashes) >> np.uint64(44)).astype(np.int64), np.full(len(hashes), -1, np.int32)
        for k in range(self.probes):
            piece = self.slots[at + k]
            found = np.where(self.hashes[piece] == hashes, piece, found)
        return found

    def groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray], dict]]:
        """For words of one length: their places, the forward sums, and the pieces by (start, end)."""
        size = np.array([len(w) + 1 for w in words])
        points = _points("".join(WORD_START + w for w in words))
        begin, order = np.cumsum(size) - size, np.argsort(size, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
            for at in range(0, len(same), self.GROUP):
                mine = same[at : at + self.GROUP]
                text = points[begin[mine][:, None] + np.arange(size[mine[0]])]
                yield mine, *self._forward(text)

    def _forward(self, text: np.ndarray) -> tuple[list[np.ndarray], dict]:
        n, length = text.shape
        prefix, down = self._prefix(text).T, powers(length + 1)[1]
        ways, arcs = [np.zeros((len(self.scores), n))], {}
        for end in range(1, length + 1):
            terms = []
            for start in range(max(0, end - self.longest), end):
                piece = self._find((prefix[end] - prefix[start]) * down[start])
                if start == end - 1 or (piece >= 0).any():
                    score = self.scores[:, piece]
                    if start == end - 1:  # a character that is no piece is spelled by its bytes
                        one = text[:, start]
                        size = 1 + (one > 0x7F) + (one > 0x7FF) + (one > 0xFFFF).astype(np.int64)
                        score = np.where(piece < 0, self.unknown * size, score)
                    arcs[start, end] = piece, score
                    terms.append(ways[start] + score)
            ways.append(_log_sum(terms))
        return ways, arcs

    def likelihoods(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each kind of text: the sum over all its segmentations."""
        out = np.zeros((len(words), len(self.scores)))
        for mine, ways, _ in self.groups(words):
            out[mine] = ways[-1].T
        return out

    def expected(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, over all segmentations by probability.

        The scores are those of one kind of text. ``weights`` has a column for each sum that is wanted.
        """
        out = np.zeros((weights.shape[1], self.scores.shape[1]))
        for mine, ways, arcs in self.groups(words):
            ahead: list[list[np.ndarray]] = [[] for _ in ways]
            ahead[-1] = [np.zeros_like(ways[0])]
            for end in range(len(ways) - 1, 0, -1):
                after = _log_sum(ahead[end]) if ahead[end] else np.full_like(ways[0], -np.inf)
                for start in range(max(0, end - self.longest), end):
                    if (start, end) in arcs:
                        piece, score = arcs[start, end]
                        share = np.exp(ways[start] + score + after - ways[-1])[0]
                        used = np.flatnonzero(piece >= 0)
                        for kind, column in enumerate(weights[mine[used]].T):
                            np.add.at(out[kind], piece[used], share[used] * column)
                        ahead[start].append(score + after)
        return out[:, :-1]


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _log_sum(terms: list[np.ndarray]) -> np.ndarray:
    if len(terms) == 1:
        return terms[0]
    terms = np.stack(terms)
    top = np.maximum(terms.max(axis=0), -1e300)
    return top + np.log(np.exp(terms - top).sum(axis=0))


def _expect(lattice: Lattice, kinds: int, apart: bool):
    """Expected pieces of the words, each counted once in every kind of text that has it; ``apart`` by kind or in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kinds if apart else 1, lattice.scores.shape[1] - 1))
        for batch in batches:
            has = (_matrix(batch.column("seen"), kinds) > 0).astype(float)
            total += lattice.expected(batch.column("word").to_pylist(), has if apart else has.sum(axis=1, keepdims=True))
        kind, piece = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(piece), pa.array(total[kind, piece])], ["kind", "piece", "n"])

    return run


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def fit_pieces(words: DataFrame, model: str, kinds: int, rounds: int = ROUNDS) -> Lattice:
    """The pieces of an existing vocabulary with scores fitted to all distinct training words.

    The vocabulary's own scores are the start: they rank the pieces, and a rank's share falls as its
    inverse. Each round counts the pieces over all segmentations, weighted by the last scores. All kinds
    of text share their scores until the last round, which counts the pieces of each kind apart. Every
    distinct word counts once in each kind of text that has it, as the pieces serve for words that are
    new. Only the counts, one for each piece and kind, come to the driver.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=model)
    usable = [
        i for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))
    ]
    ranks = np.array([-vocabulary.get_score(i) for i in usable])
    share = 1 / (ranks - ranks.min() + 10)[None]
    lattice = Lattice([vocabulary.id_to_piece(i) for i in usable], share, math.log(UNKNOWN / 256))
    train = words.where(F.exists("seen", lambda n: n > 0)).select("word", "seen")
    for n in range(rounds + 1):
        lattice.fit(np.log(share / share.sum(axis=1, keepdims=True) * (1 - UNKNOWN)))
        if n < rounds:
            apart = n == rounds - 1
            share = np.full((kinds if apart else 1, len(usable)), 0.01)
            counts = train.mapInArrow(_expect(lattice, kinds, apart), "kind long, piece long, n double").groupBy("kind", "piece")
            counts = counts.agg(F.sum("n").alias("n")).toArrow()
            share[counts.column("kind").to_numpy(), counts.column("piece").to_numpy()] += counts.column("n").to_numpy()
    return lattice


def _weigh(lattice: Lattice, totals: Totals):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = (1 - NEW_END) * np.exp(lattice.likelihoods(batch.column("word").to_pylist()))
            seen = _matrix(batch.column("seen"), len(lattice.scores))
            score = totals.score(seen, new)
            ends = np.arange(len(score) + 1, dtype=np.int32) * score.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("hash"), pa.array(seen.sum(axis=1)), pa.ListArray.from_arrays(ends, pa.array(score.ravel()))],
                ["hash", "seen", "score"],
            )

    return run


def _score(head, totals: Totals):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, score = head.value
        base = totals.base(seen)
        texts = totals.by_kind[:, 2]
        end_base, end_score = totals.base(totals.texts), totals.score(texts[None], NEW_END)[0]
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                n = part.num_rows
                text = np.repeat(np.arange(n), np.diff(words.offsets))
                at = np.minimum(np.searchsorted(hashes, words.hashes), max(0, len(hashes) - 1))
                known = hashes[at] == words.hashes if len(hashes) else np.zeros(len(at), bool)
                at, owner = at[known], text[known]
                kinds = np.stack([np.bincount(owner, column[at], n) for column in score.T], axis=1) + end_score
                rare = np.searchsorted(text[~known], np.arange(n + 1)).astype(np.int32)
                columns = [
                    part.column("doc_id"),
                    part.column("learns"),
                    pa.array(np.diff(words.offsets) + 1),
                    pa.array(np.bincount(owner, minlength=n) + int(totals.texts > 0)),
                    pa.array(np.bincount(owner, base[at], n) + end_base),
                    pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(texts), pa.array(kinds.ravel())),
                    pa.ListArray.from_arrays(rare, pa.array(words.hashes[~known].view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "learns", "n_tokens", "n_known", "base_score", "score", "rare"])

    return run


def lattice_scores(
    docs: DataFrame, learns: Column, model: str, kind: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every whole text with a model that learns from the rows where ``learns`` holds.

    A text is a sequence of words and one end; A to Z count as lower case. A word that training
    has seen is one arc of the lattice, with its discounted relative frequency. What the discounts
    leave goes to the words' segmentations into the subwords of an existing vocabulary (``model``,
    a sentencepiece file), summed over all of them by the forward recursion in log space. Words are
    independent given the text's kind, so each distinct word is worked out once.

    ``kind`` names the kind of a training text, such as its language; the KINDS most common are told
    apart and the others are one more. It isn't looked at when a text is scored: its probability is the
    sum over all kinds. The most frequent words go to every worker in a table of at most HEAD_WORDS
    rows; the rest are joined, so nothing that grows with the text passes through one place.

    Returns doc_id, learned, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 under add-one word frequencies) and score (log10 probability). A missing or empty text is
    one end. Every row gets its own scores, also if ids repeat.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(learns, F.lit(False)).alias("learns"), F.coalesce((F.lit("") if kind is None else kind).cast("string"), F.lit("")).alias("of"),
    )
    common = rows.where("learns").groupBy("of").count().orderBy(F.desc("count"), "of").collect()
    kinds = min(len(common), KINDS + 1) or 1
    number = F.lit(kinds - 1)
    for k, r in enumerate(common[: kinds - 1]):
        number = F.when(F.col("of") == r.of, k).otherwise(number)
    texts = rows.select("doc_id", "text", "learns", F.when(F.col("learns"), number).otherwise(-1).alias("kind"))
    by_kind = [f"s{k}" for k in range(kinds)]
    counted = texts.select("text", "kind").mapInArrow(_count(kinds), "hash long, word string, " + ", ".join(f"{s} long" for s in by_kind))
    words = counted.groupBy("hash", "word").agg(F.array(*[F.sum(s) for s in by_kind]).alias("seen")).checkpoint()
    totals = _totals(words, [r["count"] for r in common], kinds)
    weighed = words.mapInArrow(_weigh(fit_pieces(words, model, kinds), totals), "hash long, seen long, score array<double>").checkpoint()
    head = docs.sparkSession.sparkContext.broadcast(_head(weighed, kinds))
    scored = texts.select("doc_id", "text", "learns").mapInArrow(
        _score(head, totals),
        "doc_id long, learns boolean, n_tokens long, n_known long, base_score double, score array<double>, rare array<long>",
    ).checkpoint()
    scored = scored.withColumn("row", F.monotonically_increasing_id())  # fixed, as the rows are written
    share = F.log10((F.col("seen") + 1) / F.lit(float(totals.tokens + totals.distinct + 1)))
    rare = (
        scored.select("row", F.explode("rare").alias("hash")).join(weighed, "hash").groupBy("row")
        .agg(F.count_if(F.col("seen") > 0).alias("known"), F.sum(share).alias("base"), *[F.sum(F.col("score")[k]).alias(s) for k, s in enumerate(by_kind)])
    )
    none, prior = F.lit(0), (totals.by_kind[:, 2] + 1) / (totals.texts + kinds)
    each = F.array(*[F.col("score")[k] + F.coalesce(s, none) + math.log10(prior[k]) for k, s in enumerate(by_kind)])
    best = F.array_max("each")
    total = best + F.log10(F.aggregate("each", F.lit(0.0), lambda t, x: t + F.pow(F.lit(10.0), x - best)))
    return scored.join(rare, "row", "left").withColumn("each", each).select(
        "doc_id", F.col("learns").alias("learned"), "n_tokens", (F.col("n_known") + F.coalesce("known", none)).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", none)).alias("base_score"),
        total.alias("score"),
    )


def _totals(words: DataFrame, texts: list[int], kinds: int) -> Totals:
    texts = [*texts[: kinds - 1], sum(texts[kinds - 1 :])]
    seen = [F.col("seen")[k] for k in range(kinds)]
    distinct = F.count_if(F.exists("seen", lambda n: n > 0))
    sums = words.agg(distinct, *[f for n in seen for f in (F.sum(n), F.count_if(n > 0), F.count_if(n == 1), F.count_if(n == 2))]).first()
    by_kind = []
    for k, ends in enumerate(texts):
        tokens, types, once, twice = (x or 0 for x in sums[4 * k + 1 : 4 * k + 5])
        by_kind.append((tokens + ends, types + (ends > 0), ends, once / (once + 2 * twice) if once and twice else 0.5))
    by_kind = np.array(by_kind)
    return Totals(int(by_kind[:, 0].sum()), sums[0] + (sum(texts) > 0), sum(texts), by_kind)


def _head(words: DataFrame, kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, count and scores of the words above the smallest count that leaves at most HEAD_WORDS."""
    rows, least = 0, None
    for r in words.where("seen > 0").groupBy("seen").count().orderBy(F.desc("seen")).toLocalIterator():
        rows += r["count"]
        if rows > HEAD_WORDS:
            break
        least = r.seen
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty((0, kinds))
    table = words.where(F.col("seen") >= least).toArrow()
    hashes, seen = table.column("hash").to_numpy().view(np.uint64), table.column("seen").to_numpy()
    order = np.argsort(hashes)
    return hashes[order], seen[order], _matrix(table.column("score").combine_chunks(), kinds)[order]
