"""Removal of lines that repeat an earlier line, exactly or with one word changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from entityforge.llm.url_filter import build_filter, may_hold
from entityforge.llm.words import LOWER, NOT_WORD, Words, mix, powers, slices, split_bytes, text_bytes, words_of

#: From this many words on, a line with one word changed, added or missing is a repeat too.
EDITABLE = 8
#: Blocks of 64 bytes in the filter that finds the texts of lines; a small one only moves more lines.
FILTER_BLOCKS = 1 << 15
#: Bytes of text that are split into lines at once; some 50 times as much memory is used for them.
LINE_BYTES = 1 << 19

LINES = "doc_id long, line long, hash long, near array<long>"
VARIANTS = "variant long, place int, hash long, doc_id long, line long"


def lines_of(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of every line, the text of each line, and its number in the text."""
    data, bounds = text_bytes(texts)
    breaks = np.flatnonzero(data == 10) + 1
    count = np.diff(np.searchsorted(breaks - 1, bounds)) + 1
    edges = np.append(np.sort(np.concatenate([bounds[:-1], breaks])), len(data))
    words = split_bytes(LOWER[data], edges, NOT_WORD)
    text = np.repeat(np.arange(len(count)), count)
    return words, text, np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)


def with_text(words: Words) -> np.ndarray:
    """Which lines hold a letter or digit; brackets, rules and list marks don't."""
    first, last = words.offsets[:-1], words.offsets[1:]
    # An ASCII byte of a word is a letter or digit; most words have one at either end.
    plain = (words.data[words.starts] < 128) | (words.data[words.ends - 1] < 128)
    count = np.concatenate([[0], np.cumsum(plain)])
    out = last > first
    at = np.flatnonzero(out)
    start, end = words.starts[first[at]], words.ends[last[at] - 1]
    for i in np.flatnonzero(count[last[at]] == count[first[at]]).tolist():
        out[at[i]] = any(map(str.isalnum, words.data[start[i] : end[i]].tobytes().decode(errors="replace")))
    return out


def line_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each line's words, and hashes of about half of them from either end.

    Two lines that differ by one word agree before or after it. Their lengths differ by one at
    most, so halves of two sizes are given and one of the four is equal for both lines.
    """
    first, size = words.offsets[:-1], np.diff(words.offsets)
    up, down = powers(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(words.hashes * up[:-1], out=sums[1:])

    def run(start: np.ndarray, length: np.ndarray, salt: int) -> np.ndarray:
        return mix((sums[start + length] - sums[start]) * down[start] + mix(length.astype(np.uint64) + np.uint64(salt)))

    halves = [np.maximum(0, size - d) // 2 for d in (1, 2)]
    near = [f for h in halves for f in (run(first, h, 1 << 40), run(first + size - h, h, 1 << 41))]
    return run(first, size, 0), np.stack(near, axis=1)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", LINE_BYTES):
            words, text, number = lines_of(part.column("text"))
            whole, near = line_hashes(words)
            size = np.diff(words.offsets)
            keep = with_text(words)
            wide = np.where(size >= EDITABLE, near.shape[1], 0)[keep]
            near = near[keep][wide > 0].view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(text[keep])),
                    pa.array(number[keep]),
                    pa.array(whole[keep].view(np.int64)),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(wide)]).astype(np.int32), pa.array(near)),
                ],
                ["doc_id", "line", "hash", "near"],
            )


def _pick(wanted: np.ndarray):
    """Hash and text of the lines that the filter may hold, each hash once a stretch of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", LINE_BYTES):
                words, text, number = lines_of(part.column("text"))
                whole, _ = line_hashes(words)
                at = np.flatnonzero(may_hold(wanted, whole) & (np.diff(words.offsets) >= EDITABLE))
                at = at[np.unique(whole[at], return_index=True)[1]]
                texts, last, split, lines = part.column("text"), -1, [], []
                for i, n in sorted(zip(text[at].tolist(), number[at].tolist())):
                    if i != last:
                        last, split = i, texts[i].as_py().split("\n")
                    lines.append(split[n])
                at = np.sort(at)
                yield pa.RecordBatch.from_arrays([pa.array(whole[at].view(np.int64)), pa.array(lines, pa.string())], ["hash", "text"])

    return run


def deletions(hashes: np.ndarray) -> np.ndarray:
    """Hashes of a line with each of its words left out in turn, and of the whole line at the end."""
    n = len(hashes)
    up = powers(n + 1)[0]
    before = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up[1:])])
    after = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up[:-1])])
    return mix(np.append(before[:-1] + after[-1] - after[1:], before[-1]))


def _vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 18):
            words = words_of(part.column("text"), NOT_WORD)
            size = np.diff(words.offsets)
            made = [deletions(words.hashes[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
            line = pa.array(np.repeat(np.arange(len(size)), size + 1))
            place = np.concatenate([np.append(np.arange(n), -1) for n in size]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(made).view(np.int64)), pa.array(place), *(part.column(c).take(line) for c in ("hash", "doc_id", "line"))],
                ["variant", "place", "hash", "doc_id", "line"],
            )


def one_word_apart(a: np.ndarray, b: np.ndarray) -> bool:
    """True if one changed, added or missing word at most turns one line into the other."""
    if abs(len(a) - len(b)) > 1:
        return False
    n = min(len(a), len(b))
    front = n if (same := a[:n] == b[:n]).all() else int(same.argmin())
    back = n if (same := a[len(a) - n :][::-1] == b[len(b) - n :][::-1]).all() else int(same.argmin())
    return front + back >= max(len(a), len(b)) - 1


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 18):
            a, b = (words_of(part.column(c), NOT_WORD) for c in ("text", "earlier_text"))
            keep = [
                one_word_apart(a.hashes[a.offsets[i] : a.offsets[i + 1]], b.hashes[b.offsets[i] : b.offsets[i + 1]])
                for i in range(part.num_rows)
            ]
            yield part.select(["hash"]).filter(pa.array(keep, pa.bool_()))


def near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hashes of the distinct lines that differ by one word from an earlier one.

    Only lines that share one of their halves with another can, so only these emit all their
    variants with one word left out. A Bloom filter finds their texts without moving the others. Equal variants with the same word left out, or none, are
    joined with the earliest line among them, whose distance is then verified on the words.
    """
    halves = firsts.select("hash", F.explode(F.array_distinct("near")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    wanted = halves.join(shared, "half").select("hash").distinct().checkpoint()
    found = docs.select("text").mapInArrow(_pick(build_filter(wanted, F.col("hash"), FILTER_BLOCKS)), "hash long, text string")
    texts = found.join(wanted, "hash", "left_semi").dropDuplicates(["hash"])
    lines = texts.join(firsts.select("hash", "first.*"), "hash").checkpoint()
    variants = lines.mapInArrow(_vary, VARIANTS).withColumn("at", F.struct("doc_id", "line", "hash"))
    earliest = variants.groupBy("variant", "place").agg(F.min("at").alias("earlier")).withColumnRenamed("place", "other")
    found = (
        variants.join(earliest, "variant")
        .where("(other = place or other = -1 or place = -1) and earlier < at")
        .groupBy("hash").agg(F.min("earlier").alias("earlier"))
    )
    texts = lines.select(F.col("hash").alias("earlier_hash"), F.col("text").alias("earlier_text"))
    pairs = found.select("hash", F.col("earlier.hash").alias("earlier_hash")).join(lines.select("hash", "text"), "hash")
    return pairs.join(texts, "earlier_hash").select("hash", "text", "earlier_text").mapInArrow(_verify, "hash long")


def _known_id(id_col: str, text_col: str) -> Column:
    """The id, or one made from the text, above all usual ones."""
    return F.coalesce(F.col(id_col).cast("long"), F.shiftrightunsigned(F.xxhash64(text_col), 2) + F.lit(1 << 62))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line, hash) of every line that repeats an earlier one; see ``drop_repeated_lines``."""
    docs = docs.where(F.col(text_col).isNotNull()).select(_known_id(id_col, text_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = docs.mapInArrow(_scan, LINES)
    firsts = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.first("near").alias("near")).checkpoint()
    near = near_repeats(docs, firsts.where(F.size("near") > 0)).select("hash", F.lit(True).alias("repeats"))
    known = firsts.select("hash", "first").join(near.distinct(), "hash", "left")
    again = F.col("repeats") | ~F.struct("doc_id", "line").eqNullSafe(F.col("first"))
    return lines.select("doc_id", "line", "hash").join(known, "hash").where(again).select("doc_id", "line", "hash")


def _without(text_col: str):
    def shorten(part: pa.RecordBatch) -> pa.RecordBatch:
        texts, removed = part.column(text_col).to_pylist(), np.zeros(part.num_rows, np.int64)
        split, named = {}, []
        for i, gone in enumerate(part.column("_gone").to_pylist()):
            if gone and texts[i]:
                split[i] = texts[i].split("\n")
                named.extend((i, g["line"], g["hash"]) for g in gone if g["line"] < len(split[i]))
        # A row that shares its id with another may have other words in some of these places.
        lines = pa.array([split[i][n] for i, n, _ in named], pa.string())
        found = line_hashes(words_of(lines, NOT_WORD))[0].view(np.int64).tolist()
        dropped = {}
        for (i, n, wanted), whole in zip(named, found):
            if whole == wanted:
                dropped.setdefault(i, set()).add(n)
        for i, gone in dropped.items():
            kept = [line for n, line in enumerate(split[i]) if n not in gone]
            texts[i], removed[i] = "\n".join(kept) if kept else None, len(gone)
        columns = [
            pa.array(texts, pa.string()) if name == text_col else part.column(name)
            for name in part.schema.names if name != "_gone"
        ]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(removed, pa.int64())], [*(n for n in part.schema.names if n != "_gone"), "lines_removed"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, LINE_BYTES):
                yield shorten(part)

    return run


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from every text the lines that an earlier line of the table already has.

    Lines are compared by their words, without case and ASCII punctuation. A line repeats an
    earlier one if the words are the same or, from EDITABLE words on, if one word is changed,
    added or missing. Earlier means a smaller id, then a smaller line number. Lines without a letter
    or digit stay.

    Returns all columns of ``docs`` with the new text, and lines_removed (a column of that name is
    replaced). A text that loses all its lines becomes null. Missing and empty texts stay as they
    are. Rows that share an id count as one document: a line that they have in the same place is one
    line, and each row loses only what repeats. Rows without an id come last.
    """
    docs = docs.drop("lines_removed", "_gone", "_id")
    gone = repeated_lines(docs, id_col, text_col).groupBy("doc_id").agg(F.collect_set(F.struct("line", "hash")).alias("_gone"))
    joined = docs.join(gone.withColumnRenamed("doc_id", "_id"), _known_id(id_col, text_col) == F.col("_id"), "left").drop("_id")
    return joined.mapInArrow(_without(text_col), StructType([*docs.schema.fields, StructField("lines_removed", LongType())]))
