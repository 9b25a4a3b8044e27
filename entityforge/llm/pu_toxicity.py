"""Toxicity scores learned from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.llm.words import NOT_WORD, mix, powers, slices, words_of

#: Classifiers whose probabilities are averaged, each fitted on its own sample.
CLASSIFIERS = 3
#: Confirmed toxic and unlabelled documents that a classifier learns from, on average at most.
TOXIC_DOCS, UNLABELLED_DOCS = 2_000, 4_000
#: Longer documents, in characters, are scored but not learned from.
LEARNED_CHARS = 100_000
#: Word features: the whole word and its first bytes, hashed into so many bits.
PREFIXES, FEATURE_BITS = (4, 5, 6, 7), 18
#: Features of a classifier: those that set toxic texts apart most, found in so many of them.
FEATURES, LEAST_TOXIC = 1024, 3
STEPS, STEP_SIZE, SHRINKAGE = 300, 0.05, 1e-3

MODEL = "classifier int, features binary, weights binary"


class Features(NamedTuple):
    """Every occurrence of a feature, as text and feature number, and the words of each text."""

    text: np.ndarray
    feature: np.ndarray
    words: np.ndarray


def word_features(texts: pa.Array) -> Features:
    words = words_of(texts, NOT_WORD)
    up, down = powers(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    count = np.diff(words.offsets)
    text = np.repeat(np.arange(len(texts)), count)
    found, owner = [words.hashes], [text]
    for size in PREFIXES:
        longer = words.ends - words.starts > size
        start = words.starts[longer]
        found.append(mix((sums[start + size] - sums[start]) * down[start] + np.uint64(size)))
        owner.append(text[longer])
    feature = np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)
    return Features(np.concatenate(owner), feature.astype(np.int64), count)


def _all_features(texts: pa.Array) -> Features:
    """Features of a sample, found a slice at a time and kept in little room."""
    parts, first = [], 0
    for part in slices(pa.record_batch([texts], ["text"]), "text"):
        found = word_features(part.column("text"))
        parts.append(((found.text + first).astype(np.int32), found.feature.astype(np.int32), found.words))
        first += part.num_rows
    return Features(*(np.concatenate(c) for c in zip(*parts)))


def _texts_with(found: Features) -> np.ndarray:
    """In how many texts each feature occurs."""
    pairs = found.text.astype(np.int64) << FEATURE_BITS | found.feature
    pairs.sort()
    first = np.diff(pairs, prepend=-1) != 0
    return np.bincount(pairs[first] & ((1 << FEATURE_BITS) - 1), minlength=1 << FEATURE_BITS)


def _matrix(found: Features, chosen: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Scaled rates of the chosen features; the last two columns are the length and a constant."""
    place = np.full(1 << FEATURE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    column = place[found.feature]
    known, width = column >= 0, len(chosen) + 2
    cells = np.bincount(found.text[known].astype(np.int64) * width + column[known], minlength=len(found.words) * width)
    out = cells.reshape(-1, width).astype(np.float32)
    out[:, :-2] *= scale / np.sqrt(found.words + 10.0)[:, None]
    out[:, -2], out[:, -1] = np.log1p(found.words), 1
    return out


def fit(toxic: pa.Array, unlabelled: pa.Array, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Features and their weights, the last two for the length of a text and a constant.

    The share ``prior`` of the unlabelled texts is toxic, too. Their risk as harmless texts is
    therefore lowered by that of the toxic ones, times ``prior``. Where the difference falls
    below zero, the classifier has learned the sample by heart, and the step goes the other way.
    """
    p, u = _all_features(toxic), _all_features(unlabelled)
    with_p, with_u = _texts_with(p), _texts_with(u)
    ratio = np.log((with_p + 0.5) / (len(toxic) + 1)) - np.log((with_u + 0.5) / (len(unlabelled) + 1))
    gain = np.where(with_p >= LEAST_TOXIC, with_p * ratio, 0)
    chosen = np.argsort(-gain, kind="stable")[:FEATURES]
    chosen = chosen[gain[chosen] > 0]
    scale = (3 * ratio[chosen]).astype(np.float32)
    x, y = _matrix(p, chosen, scale), _matrix(u, chosen, scale)
    weights = np.zeros(x.shape[1], np.float32)
    weights[-1] = -2
    shrink = np.where(np.arange(len(weights)) < len(chosen), SHRINKAGE, 0).astype(np.float32)
    pull = prior * x.mean(axis=0)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        at_x, at_y = x @ weights, y @ weights
        harmless = np.logaddexp(0, at_y).mean() - prior * np.logaddexp(0, at_x).mean()
        slope = y.T @ _probability(at_y) / len(y)
        if harmless >= 0:  # the slopes of the toxic texts' two risks add up to a constant
            slope = slope - pull
        else:
            slope = prior * (x.T @ _probability(at_x)) / len(x) - slope
        slope = slope + shrink * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope * slope
        weights -= STEP_SIZE * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    weights[:-2] *= scale
    return chosen, weights


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _fit_group(prior: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        toxic = table.column("toxic").combine_chunks()
        text = table.column("text").combine_chunks()
        features, weights = np.empty(0, np.int64), np.array([0, -60], np.float32)
        if toxic.true_count and toxic.false_count:
            features, weights = fit(text.filter(toxic), text.filter(pc.invert(toxic)), prior)
        row = [[key[0].as_py()], [features.astype(np.int32).tobytes()], [weights.tobytes()]]
        return pa.table(row, schema=pa.schema([("classifier", pa.int32()), ("features", pa.binary()), ("weights", pa.binary())]))

    return run


def learn_toxicity(
    docs: DataFrame, toxic: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fit the classifiers on texts of ``docs``; the ids in ``toxic`` are those of confirmed toxic ones.

    Each classifier draws about TOXIC_DOCS confirmed and UNLABELLED_DOCS other documents by the hash of
    their ids, all if there are fewer, and is fitted in a task of its own. Documents without an
    id or text, and those over LEARNED_CHARS, are passed over. Without any confirmed toxic
    document the list is empty.
    """
    def drawn(ids: DataFrame, limit: int, confirmed: bool) -> DataFrame:
        ids = ids.where(F.col("id").isNotNull())
        share = min(1.0, limit / max(1, ids.count()))
        draw = F.pmod(F.xxhash64("id", "classifier", F.lit(confirmed)), F.lit(1 << 30)) < int(share * (1 << 30))
        every = F.explode(F.sequence(F.lit(1), F.lit(CLASSIFIERS))).alias("classifier")
        return ids.select("id", every).where(draw).withColumn("toxic", F.lit(confirmed))

    confirmed = drawn(toxic.select(F.col(id_col).alias("id")).distinct(), TOXIC_DOCS, True)
    others = drawn(docs.select(F.col(id_col).alias("id")), UNLABELLED_DOCS, False).distinct()
    usable = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= LEARNED_CHARS)
    # At most about CLASSIFIERS * (TOXIC_DOCS + UNLABELLED_DOCS) ids.
    sample = usable.join(F.broadcast(confirmed.union(others)), "id")
    fitted = sample.groupBy("classifier").applyInArrow(_fit_group(prior), MODEL).orderBy("classifier").collect()
    models = [(np.frombuffer(r.features, np.int32), np.frombuffer(r.weights, np.float32)) for r in fitted]
    return [m for m in models if len(m[0])]


def _score(models: list[tuple[np.ndarray, np.ndarray]], text_col: str):
    known = np.unique(np.concatenate([features for features, _ in models]))
    weights = np.zeros((len(models), len(known)))
    for row, (features, w) in zip(weights, models):
        row[np.searchsorted(known, features)] = w[:-2]
    tails = [w[-2:].astype(float) for _, w in models]

    def scores(texts: pa.Array) -> np.ndarray:
        found, total = word_features(texts), np.zeros(len(texts))
        place = np.full(1 << FEATURE_BITS, -1)
        place[known] = np.arange(len(known))
        column = place[found.feature]
        text, column = found.text[column >= 0], column[column >= 0]
        for row, (by_length, constant) in zip(weights, tails):
            rate = np.bincount(text, row[column], len(texts)) / np.sqrt(found.words + 10.0)
            total += _probability(rate + by_length * np.log1p(found.words) + constant)
        return total / len(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                score = pa.array(scores(part.column(text_col)))
                yield pa.RecordBatch.from_arrays([*part.columns, score], [*part.schema.names, "score"])

    return run


def score_toxicity(docs: DataFrame, models: list[tuple[np.ndarray, np.ndarray]], text_col: str = "text") -> DataFrame:
    """Add score, the mean probability over the classifiers that a whole text is toxic.

    Only the text counts, so equal texts have equal scores. A missing or empty text gets the
    classifiers' probability for no words at all. Without classifiers every score is 0. A column
    of this name in ``docs`` is replaced; repeated rows and rows without an id are scored each.
    """
    docs = docs.drop("score")
    if not models:
        return docs.withColumn("score", F.lit(0.0))
    schema = docs.withColumn("score", F.lit(None).cast("double")).schema
    return docs.mapInArrow(_score(models, text_col), schema)
