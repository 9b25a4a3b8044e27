"""Packing of tokenised documents into training sequences by harmonic classes."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.llm.words import pieces_of, slices, split_bytes, text_bytes

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "sequence_length long"
)
#: Words and their ids that a worker remembers, together some 60 MB; longer words, in bytes, are not.
WORDS_KEPT, IDS_KEPT, LONGEST_KEPT = 1_000_000, 8_000_000, 64
#: Words that are tokenised in one go.
JOINED = 256
#: A piece goes into a class whole if it fills this share of the class's slot.
SLOT_FILL = 0.97
#: Rests of at most this share of a sequence are never cut further.
SMALLEST_CUT = 64


class WordIds:
    """Token ids of texts, each common word tokenised once.

    It holds for tokenizers that drop white space and never join across it. Texts are split at
    spaces and line feeds only; other white space stays inside a word and is the tokenizer's.
    Words are looked up by hash, and taken as known only if their size and sum of bytes agree.
    If the tokenizer ignores case, a word is tokenised once for all its spellings.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.caseless = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.checks = np.full(1, 2**64 - 1, np.uint64), np.full(1, -1)  # an end that no word has
        self.starts, self.sizes, self.ids = np.zeros(1, np.int64), np.zeros(1, np.int64), np.empty(0, np.uint32)
        self.again = np.zeros(1, bool)

    def _make_room(self) -> None:
        """Forget the words that didn't come again since the last time, or all if most did."""
        keep = np.flatnonzero(self.again | (self.checks == -1))
        sizes = self.sizes[keep]
        if len(keep) > WORDS_KEPT // 2 or sizes.sum() > IDS_KEPT // 2:
            return self._forget()
        starts = np.cumsum(sizes) - sizes
        self.ids = self.ids[np.arange(sizes.sum()) + np.repeat(self.starts[keep] - starts, sizes)]
        self.hashes, self.checks, self.starts, self.sizes = self.hashes[keep], self.checks[keep], starts, sizes
        self.again = np.zeros(len(keep), bool)

    def _tokenise(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of each word's."""
        texts = words.cast(pa.large_string()).to_pylist()
        ids, sizes = [np.empty(0, np.uint32)], np.zeros(len(texts), np.int64)
        for first in range(0, len(texts), JOINED):
            some = texts[first : first + JOINED]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0, *(len(w) + 1 for w in some[:-1])])
            owner = np.searchsorted(starts, np.fromiter((a for a, _ in found.offsets), np.int64), side="right") - 1
            ids.append(np.array(found.ids, np.uint32))
            sizes[first : first + len(some)] = np.bincount(owner, minlength=len(some))
        return np.concatenate(ids), sizes

    def _learn(self, hashes: np.ndarray, checks: np.ndarray, words: pa.Array) -> None:
        ids, sizes = self._tokenise(words)
        if len(self.hashes) + len(hashes) > WORDS_KEPT or len(self.ids) + len(ids) > IDS_KEPT:
            self._make_room()
        at = np.searchsorted(self.hashes, hashes)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        for name, new in (("hashes", hashes), ("checks", checks), ("starts", starts), ("sizes", sizes), ("again", False)):
            setattr(self, name, np.insert(getattr(self, name), at, new))
        self.ids = np.concatenate([self.ids, ids])

    def _fold(self, data: np.ndarray) -> np.ndarray:
        """The bytes with A to Z in lower case, where that can't change any ids."""
        if not self.caseless or any(t in data.tobytes().lower() for t in self.added):
            return data  # the tokenizer looks for its added tokens before it drops case
        upper = (data >= 65) & (data <= 90)
        # Before a combining mark, a small letter may become one character with it where a capital does not.
        upper[:-1] &= (data[1:] < 128) | (data[1:] == 0xC3)
        return np.where(upper, data | 32, data)

    def _find(self, distinct: np.ndarray, owner: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word is kept, and whether it is; ``owner`` is its place among the ``distinct`` hashes."""
        place = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        known = self.hashes[place] == distinct
        place = place[owner]
        return place, known[owner] & (self.checks[place] == checks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text in them."""
        data, bounds = text_bytes(texts)
        data = self._fold(data)
        words = split_bytes(data, bounds, b" \n")
        total = np.concatenate([[0], np.cumsum(data, dtype=np.int64)])
        length = words.ends - words.starts
        checks = length << 32 | (total[words.ends] - total[words.starts]) & 0xFFFFFFFF
        distinct, owner = np.unique(words.hashes, return_inverse=True)
        place, known = self._find(distinct, owner, checks)
        self.again[place[known]] = True
        new = np.flatnonzero(~known & (length <= LONGEST_KEPT))
        if len(new):
            hashes, first = np.unique(words.hashes[new], return_index=True)
            new = new[first]
            fresh = self.hashes[place[new]] != hashes
            hashes, new = hashes[fresh], new[fresh]
            self._learn(hashes, checks[new], pieces_of(data, words.starts[new], words.ends[new]))
            place, known = self._find(distinct, owner, checks)
        starts, sizes, ids = self.starts[place], self.sizes[place], self.ids
        if len(rest := np.flatnonzero(~known)):  # long words, and those that were forgotten or share a hash
            more, count = self._tokenise(pieces_of(data, words.starts[rest], words.ends[rest]))
            starts[rest], sizes[rest] = len(ids) + np.cumsum(count) - count, count
            ids = np.concatenate([ids, more])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)], ends[words.offsets]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The worker's own, which goes on from task to task."""
    return WordIds(path)


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """(piece length, documents a sequence) for a document: the harmonic classes of its pieces.

    Class k holds pieces of at most capacity / k tokens, k to a sequence. A piece that nearly
    fills its slot goes in whole; else a slot of the next class is cut off and the rest goes on.
    """
    out = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        if rest <= capacity // SMALLEST_CUT or rest >= SLOT_FILL * (capacity // k):
            out.append((rest, k))
            break
        out.append((capacity // (k + 1), k + 1))
        rest -= capacity // (k + 1)
    return out


class Packer:
    """Open sequences of one worker, one for each class."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.sequence = capacity, first
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        for length, k in cuts(len(ids), self.capacity):
            held = self.open.setdefault(k, [])
            held.append((doc_id, start, ids[start : start + length], len(ids)))
            start += length
            if len(held) == k:
                self._close(self.open.pop(k))

    def _close(self, pieces: list[tuple]) -> None:
        offset, total = 0, sum(len(p[2]) for p in pieces)
        for doc_id, start, ids, tokens in pieces:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.rows.append((doc_id, start, len(ids), crc, tokens, self.sequence, offset, total))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Chain what lies in open sequences; the last part gets sequences of powers of two."""
        chain = [p for k in sorted(self.open) for p in self.open[k]]
        self.open, left = {}, sum(len(p[2]) for p in chain)
        chain.reverse()
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left, taken = left - room, []
            while room:
                doc_id, start, ids, tokens = chain.pop()
                taken.append((doc_id, start, ids[:room], tokens))
                if len(ids) > room:
                    chain.append((doc_id, start + room, ids[room:], tokens))
                room -= len(taken[-1][2])
            self._close(taken)

    def drain(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [()] * len(schema)
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)
        self.rows = []
        return batch


def _pack(path: str, end_id: int, capacity: int):
    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = words.encode(part.column("text"))
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    packer.add(doc_id, np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)))
                yield packer.drain(schema)
        packer.finish()
        yield packer.drain(schema)

    return run


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
) -> DataFrame:
    """Pack every document's tokens, each followed by ``end_id``, into sequences of ``capacity``.

    Documents are cut into pieces of harmonic classes: class k takes pieces of about
    capacity / k tokens and fills each sequence with exactly k of them. Every worker fills its own
    sequences in one pass over its documents, without a shuffle. What is left open at its end is
    chained and cut, the very last part into powers of two, which need no padding.

    ``tokenizer`` is the path of a tokenizers file that drops white space, readable by every
    worker. Returns a row for each piece: doc_id, start (tokens of its document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id
    (unique, with gaps), offset within the sequence and sequence_length. A missing or empty text
    gives only ``end_id``. Repeated rows are packed each.
    """
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(_pack(tokenizer, end_id, capacity), PIECES)
