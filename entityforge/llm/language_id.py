"""Language identification by cross-parsing against labelled text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from entityforge.llm.words import slices

#: Characters of labelled text for each language, taken from so many documents.
SAMPLE_CHARS, SAMPLE_DOCS = 32_000, 64
#: Letters that are told apart; rarer ones count as one unknown letter.
LETTERS = 60
#: Letters of a text that are parsed in one go; a phrase ends at such a bound.
STRETCH = 512
UNDETERMINED = "und"

_OTHER, _GAP, _PAD = 0, 1, 2


def suffix_automaton(codes: list[int], alphabet: int) -> np.ndarray:
    """Transitions of the smallest automaton that accepts every substring; -1 where there is none."""
    move: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new, p = len(move), last
        move.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in move[p]:
            move[p][c] = new
            p = link[p]
        if p >= 0:
            q = move[p][c]
            if length[q] != length[p] + 1:
                copy = len(move)
                move.append(dict(move[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and move[p].get(c) == q:
                    move[p][c] = copy
                    p = link[p]
                link[q], q = copy, copy
            link[new] = q
        last = new
    table = np.full((len(move), alphabet), -1, np.int32)
    for state, to in enumerate(move):
        table[state, list(to)] = list(to.values())
    return table


@lru_cache(maxsize=1)
def parser(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code of each character, and one table of transitions for all languages with their roots.

    An entry is twice the next state, plus one if a phrase ends before the character. Parsing is
    greedy: from the root the automaton follows the text as long as the labelled text has it.
    The last array weighs a phrase by the bits that name a place in the labelled text.
    """
    common = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
    code = {c: i + 3 for i, (c, _) in enumerate(sorted(common.items(), key=lambda x: (-x[1], x[0]))[:LETTERS])}
    of = np.full(0x110000, _GAP, np.uint8)
    for i in range(len(of)):
        if (c := chr(i)).isalpha():
            of[i] = code.get(c.lower(), _OTHER)
    tables, roots, base = [], [], 0
    for _, text in samples:
        codes = _squeeze(of[_points(text)], np.array([0]))[0]
        to = suffix_automaton(codes.tolist(), len(code) + 3)
        fresh = np.where(to[0] < 0, 0, to[0])  # a new phrase starts with this character
        table = np.where(to < 0, 2 * (fresh + base) + 1, 2 * (to + base))
        table[:, _PAD] = 2 * (np.arange(len(to)) + base)
        tables.append(table.astype(np.int32))
        roots.append(base)
        base += len(to)
    bits = np.log2([2.0 + len(text) for _, text in samples])
    return of, np.concatenate(tables), np.array(roots, np.int32), bits


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _squeeze(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop all but the first of adjacent gaps; also says which codes stay."""
    keep = codes != _GAP
    keep[1:] |= codes[:-1] != _GAP
    keep[starts[starts < len(codes)]] = True
    return codes[keep], keep


def phrases(texts: list[str | None], samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Weighted number of phrases of each text in each language, and each text's letters."""
    of, table, roots, bits = parser(samples)
    sizes = np.array([len(t) if t else 0 for t in texts])
    codes, doc = of[_points("".join(t for t in texts if t))], np.repeat(np.arange(len(texts)), sizes)
    letters = np.bincount(doc[codes != _GAP], minlength=len(texts))
    codes, keep = _squeeze(codes, np.cumsum(sizes) - sizes)
    doc = doc[keep]
    count = np.bincount(doc, minlength=len(texts))
    place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    stretches = -(-count // STRETCH)
    column = (np.cumsum(stretches) - stretches)[doc] + place // STRETCH
    grid = np.full((STRETCH, stretches.sum()), _PAD, np.uint8)
    grid[place % STRETCH, column] = codes
    flat, width = table.ravel(), table.shape[1]
    state = np.repeat(roots[:, None], grid.shape[1], axis=1)
    ends = np.ones(state.shape, np.int32)
    for row in grid:
        state = flat[state * width + row]
        ends += state & 1
        state >>= 1
    owner = np.repeat(np.arange(len(texts)), stretches)
    out = np.stack([np.bincount(owner, e, len(texts)) for e in ends], axis=1)
    return out * bits, letters


def _identify(samples: tuple[tuple[str, str], ...], text_col: str):
    names = np.array([name for name, _ in samples], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                cost, letters = phrases(part.column(text_col).to_pylist(), samples)
                best = cost.argmin(axis=1)
                sure = np.zeros(len(best))
                if len(names) > 1:
                    low = np.partition(cost, 1, axis=1)
                    np.divide(low[:, 0], low[:, 1], out=sure, where=low[:, 1] > 0)
                known = letters > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                        pa.array(np.where(known, 1.0 - sure, 0.0)),
                    ],
                    [*part.schema.names, "lang_pred", "score"],
                )

    return run


def labelled_samples(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id"
) -> tuple[tuple[str, str], ...]:
    """(language, text) of at most ``SAMPLE_CHARS`` characters for each language in ``docs``.

    The starts of ``SAMPLE_DOCS`` documents, chosen by the hash of their ids, make up a
    language's text. Languages with more documents come first, as they win ties. Rows without a
    language or text are passed over.
    """
    first = Window.partitionBy("lang").orderBy("h", "part")
    part = F.substring(text_col, 1, 4 * SAMPLE_CHARS // SAMPLE_DOCS).alias("part")
    docs = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    order = docs.groupBy(F.col(lang_col).alias("lang")).count().orderBy(F.desc("count"), "lang").collect()
    rows = (
        docs.select(F.col(lang_col).alias("lang"), part, F.xxhash64(id_col).alias("h"))
        .withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_DOCS).collect()
    )
    text: dict[str, str] = {row.lang: "" for row in order}
    for row in sorted(rows, key=lambda r: (r.lang, r.n)):
        text[row.lang] = f"{text[row.lang]} {row.part}"[:SAMPLE_CHARS]
    return tuple((lang, t) for lang, t in text.items() if any(c.isalpha() for c in t))


def identify_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], text_col: str = "text") -> DataFrame:
    """Add lang_pred and score: the language whose labelled text needs the fewest phrases.

    Each whole text is cut greedily into the longest phrases that occur in a language's labelled
    text; the number of phrases, weighted by the size of that text, is the cross-parsing
    entropy. ``score`` is the best language's lead over the second, from 0 to 1 (1 if only one
    is known). A text that is missing or has no letter is ``und`` with score 0. Columns of
    these names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    fields = [*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    if not samples:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    return docs.mapInArrow(_identify(samples, text_col), StructType(fields))
