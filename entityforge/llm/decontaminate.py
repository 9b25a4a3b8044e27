"""Passages of benchmark items in documents, by SimHash windows and a multi-index search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.llm.words import NOT_WORD, Words, mix, powers, shingles, slices, words_of

#: Bits in which a window may differ from an item's: with one block more, some block is equal.
RADIUS = 3
BLOCKS, BLOCK_BITS = RADIUS + 1, 16
#: Smallest window in words; sizes double from here. Shorter items are looked for word by word.
SMALLEST = 4
#: Characters of items that are searched in one pass over the documents.
TEXT_A_PASS = 1 << 22
#: Text whose windows are held at once.
SEARCH_BYTES = 1 << 19

HITS = "doc_id long, item_id long, start_word long, similarity double"


class Items(NamedTuple):
    """Fingerprints of the items' windows with their places, and the items' shingle weights.

    ``short`` has, by length, the items with too few words for a window, by a hash of their words.
    """

    ids: np.ndarray
    lengths: np.ndarray
    shingles: list[dict[int, float]]
    prints: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    short: dict[int, dict[int, list[int]]]


def intact_run(length: int, shingle_words: int, least: float) -> int:
    """Words in a row that any passage with a similarity of ``least`` shares with an item of ``length`` words.

    An edit between two shared runs takes at least shingle_words - 1 shingles from the item and adds
    as many to the passage, and one more on either side. That bounds the edits, and the longest run
    holds at least an even share of the shingles left. Shingles count as equal in weight here.
    """
    if length <= shingle_words:
        return length
    count, lost = length - shingle_words + 1, shingle_words - 1
    edits = int((1 - least) * count / (lost + least * shingle_words) + 1e-9)
    return math.ceil(least * (count + lost * edits) / (edits + 1) - 1e-9) + lost


def window_size(run: int) -> int:
    """Words in the largest windows of which one always falls into a shared run of ``run`` words."""
    size = SMALLEST
    while 2 * size + step(2 * size) - 1 <= run:
        size *= 2
    return size


def step(size: int) -> int:
    """Words between the windows of a document."""
    return max(1, size // 4)


def sign_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums, word by word, of the signs that each word gives to the 64 bits.

    The sums may wrap around; differences over a window are right all the same.
    """
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8)
    out = np.zeros((len(hashes) + 1, 64), np.int16)
    np.cumsum(2 * bits - 1, axis=0, dtype=np.int16, out=out[1:])
    return out


def fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` words at ``starts``."""
    return np.packbits(sums[starts + size] - sums[starts] > 0, axis=1).view(np.uint64).ravel()


def prepare(ids: list[int], texts: list[str], shingle_words: int, least: float, spread: dict[int, int]) -> Items:
    """Fingerprints of every item's windows, at each offset.

    ``spread`` has the number of different items for each shingle that more than one holds.
    """
    words = words_of(pa.array(texts, pa.string()), NOT_WORD, characters=True)
    lengths = np.diff(words.offsets)
    sums = sign_sums(words.hashes)
    sizes = np.array([window_size(intact_run(int(n), shingle_words, least)) if n >= SMALLEST else 0 for n in lengths])
    prints = {}
    for size in sorted({*sizes.tolist()} - {0}):
        chosen = np.flatnonzero(sizes == size)
        count = lengths[chosen] - size + 1
        item = np.repeat(chosen, count)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        prints[size] = fingerprints(sums, words.offsets[item] + offset, size), item, offset
    hashes, owner = shingles(words, shingle_words)
    short: dict[int, dict[int, list[int]]] = {}
    for i in np.flatnonzero((lengths > 0) & (lengths < SMALLEST)).tolist():
        n = int(lengths[i])
        whole = shingles(one(words, words.offsets[i], words.offsets[i + 1]), n)[0]
        short.setdefault(n, {}).setdefault(int(whole[0]), []).append(i)
    sets = [set() for _ in ids]
    for h, i in zip(hashes.tolist(), owner.tolist()):
        sets[i].add(h)
    return Items(np.array(ids), lengths, [{h: 1 / spread.get(h, 1) for h in s} for s in sets], prints, short)


def block_index(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each block of bits: where each value's fingerprints begin, and their order."""
    out = []
    for b in range(BLOCKS):
        value = block(prints, b)
        out.append((np.searchsorted(np.sort(value), np.arange((1 << BLOCK_BITS) + 1)), np.argsort(value, kind="stable")))
    return out


def block(prints: np.ndarray, b: int) -> np.ndarray:
    return ((prints >> np.uint64(b * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


def near(windows: np.ndarray, prints: np.ndarray, index: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (window, item fingerprint) that differ in at most RADIUS bits."""
    pairs = []
    for b, (begin, order) in enumerate(index):
        value = block(windows, b)
        count = (begin[1:] - begin[:-1])[value]
        hit = np.flatnonzero(count)
        count = count[hit]
        window = np.repeat(hit, count)
        place = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin[value[hit]], count)
        item = order[place]
        close = np.bitwise_count(windows[window] ^ prints[item]) <= RADIUS
        pairs.append(window[close] * len(prints) + item[close])
    return np.divmod(np.unique(np.concatenate(pairs)), len(prints))


def similarity(item: dict[int, float], window: set[int]) -> float:
    """Shared weight over all weight; a shingle weighs less the more items hold it.

    Shingles that the item lacks weigh as much as its own do on average.
    """
    if not item:
        return 0.0
    shared, total = sum(w for h, w in item.items() if h in window), sum(item.values())
    return shared / (total + total / len(item) * sum(1 for h in window if h not in item))


def one(words: Words, first: int, end: int) -> Words:
    """The words from ``first`` to ``end`` as a text of their own."""
    return Words(words.hashes[first:end], None, None, np.array([0, end - first]), None)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each start, as ``shingles`` makes them."""
    up = powers(size + 1)[0]
    return mix(sum((hashes[starts + j] * up[j + 1] for j in range(size)), np.zeros(len(starts), np.uint64)))


def _leaks(words: Words, items: Items, index: dict, shingle_words: int, least: float) -> dict[tuple[int, int], tuple[float, int]]:
    """(text, item): best similarity and the word where that window starts."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    sums, offsets = sign_sums(words.hashes), words.offsets
    for size, known in items.short.items():
        starts = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words.hashes)) >= size)
        hashes = run_hashes(words.hashes, starts, size)
        at = np.flatnonzero(np.isin(hashes, np.array(list(known), np.uint64)))
        text = np.searchsorted(offsets, starts[at], side="right") - 1
        for t, h, start in zip(text.tolist(), hashes[at].tolist(), starts[at].tolist()):
            for i in known[h]:
                best.setdefault((t, i), (1.0, int(offsets[t]) - start))
    for size, (prints, item, offset) in items.prints.items():
        windows = np.maximum(0, np.diff(offsets) - size + step(size)) // step(size)
        text = np.repeat(np.arange(len(windows)), windows)
        starts = offsets[text] + step(size) * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
        window, which = near(fingerprints(sums, starts, size), prints, index[size])
        for t, i, start in sorted({*zip(text[window].tolist(), item[which].tolist(), (starts[window] - offset[which]).tolist())}):
            first, end = max(start, int(offsets[t])), min(start + int(items.lengths[i]), int(offsets[t + 1]))
            alike = similarity(items.shingles[i], set(shingles(one(words, first, end), shingle_words)[0].tolist()))
            if alike >= least:
                best[t, i] = max(best.get((t, i), (0.0, 0)), (alike, int(offsets[t]) - first))
    return best


def _grams(shingle_words: int):
    """Every item's shingles with its pass and a hash of all its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t"):
                words = words_of(part.column("t"), NOT_WORD, characters=True)
                hashes, owner = shingles(words, shingle_words)
                whole = np.array([shingles(one(words, a, b), max(1, b - a))[0].sum() for a, b in zip(words.offsets[:-1], words.offsets[1:])], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("part").take(pa.array(owner)), pa.array(whole[owner].view(np.int64)), pa.array(hashes.view(np.int64))],
                    ["part", "item", "shingle"],
                )

    return run


def _search(items: Items, shingle_words: int, least: float):
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start_word", pa.int64()), ("similarity", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {size: block_index(prints) for size, (prints, _, _) in items.prints.items()}
        for batch in batches:
            for part in slices(batch, "text", SEARCH_BYTES):
                best = _leaks(words_of(part.column("text"), NOT_WORD, characters=True), items, index, shingle_words, least)
                docs = part.column("doc_id").take(pa.array([t for t, _ in best], pa.int64()))
                rest = [[int(items.ids[i]) for _, i in best], [-s for _, s in best.values()], [a for a, _ in best.values()]]
                yield pa.RecordBatch.from_arrays([docs, *(pa.array(c, f.type) for c, f in zip(rest, list(schema)[1:]))], schema=schema)

    return run


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shingle_words: int = 5,
    least: float = 0.8,
) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Windows slide over every whole document, small enough that one stays as it was in any passage
    with the least similarity (see ``intact_run``). Their SimHash
    fingerprints are looked up in an index of the items' windows: fingerprints within RADIUS
    bits are equal in one of RADIUS + 1 blocks, so none within the radius is missed. Around each
    candidate an item-sized window is compared with the item by word shingles, weighted by how few
    different items hold them, and counts from a similarity of ``least``. Words are compared without case and ASCII punctuation.

    The items of one pass are sent to the workers; more than TEXT_A_PASS characters take more passes.
    Returns one row for each document and item: doc_id, item_id, start_word (words before the
    passage) and similarity. Items of fewer than SMALLEST words are found where all their words
    stand in a row. In scripts without spaces each character counts as a word. Missing or empty
    texts match nothing. Repeated rows are reported each.
    """
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("long").alias("i"), F.col(item_text).alias("t"))
    passes = -(-(items.agg(F.sum(F.length("t"))).first()[0] or 0) // TEXT_A_PASS)
    found = docs.sparkSession.createDataFrame([], HITS)
    if not passes:
        return found
    items = items.withColumn("part", F.pmod(F.xxhash64("i", "t"), F.lit(passes)))
    grams = items.select("part", "t").mapInArrow(_grams(shingle_words), "part long, item long, shingle long")
    spread = grams.select("item", "shingle").distinct().groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    spread = grams.select("part", "shingle").distinct().join(spread, "shingle").checkpoint()
    for n in range(passes):
        rows = items.where(F.col("part") == n).orderBy("i", "t").collect()
        shared = {r.shingle % (1 << 64): r.n for r in spread.where(F.col("part") == n).collect()}
        ready = prepare([r.i for r in rows], [r.t for r in rows], shingle_words, least, shared)
        found = found.union(chosen.mapInArrow(_search(ready, shingle_words, least), HITS))
    return found
