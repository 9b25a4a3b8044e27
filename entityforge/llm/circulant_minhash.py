"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entityforge.llm.words import mix, shingles, slices, words_of
from entityforge.operators.components import connected_components

#: Positions that the permutations work on.
UNIVERSE = 1 << 20
#: Shingles whose permuted values are held at once.
CHUNK = 2048
#: Text of either side that one task compares with each other.
BLOCK_BYTES = 1 << 21
#: Candidates of a neighbourhood that are compared with all others before the rest are.
PIONEERS = 32
_ROW_BITS = 12
_HASH_BITS = np.uint64(64 - _ROW_BITS)

SIGNATURE = "doc_id long, n_shingles long, n_bytes long, set_a long, set_b long, bands array<long>"


def signature_windows(coordinates: int, seed: int = 1) -> np.ndarray:
    """Row s holds the values of position s under all shifts of one permutation.

    Shifting the permutation by k puts the value of s + k at s, so the ``coordinates`` values
    of a position lie side by side and one permutation serves every coordinate.
    """
    order = np.random.default_rng(seed).permutation(UNIVERSE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: coordinates - 1]]), coordinates)


def distinct_shingles(texts: pa.Array, size: int) -> np.ndarray:
    """Sorted keys of the distinct shingles of each text: its number, then 52 bits of the hash."""
    hashes, text = shingles(words_of(texts), size)
    keys = np.sort((text.astype(np.uint64) << _HASH_BITS) | (hashes >> np.uint64(_ROW_BITS)))
    return keys[np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0]


def _sign(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = signature_windows(bands * rows)
        weights = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)
        for batch in batches:
            for part in slices(batch, "text"):
                for at in range(0, part.num_rows, 1 << _ROW_BITS):
                    yield _signed(part.slice(at, 1 << _ROW_BITS), size, windows, weights)

    return run


def _signed(part: pa.RecordBatch, size: int, windows: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    n = part.num_rows
    keys = distinct_shingles(part.column("text"), size)
    hashes, text = keys & np.uint64((1 << int(_HASH_BITS)) - 1), (keys >> _HASH_BITS).astype(np.int64)
    count = np.bincount(text, minlength=n)
    ends = np.cumsum(count)
    digests = []
    for salt in (0x1234567, 0x7654321):  # sums of spread hashes stand for the whole set
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(salt)))])
        digests.append((sums[ends] - sums[ends - count]).view(np.int64))
    lows = np.full((n, windows.shape[1]), UNIVERSE, np.uint32)
    places = (mix(hashes) & np.uint64(UNIVERSE - 1)).astype(np.int64)  # the first permutation
    for at in range(0, len(places), CHUNK):
        here = text[at : at + CHUNK]
        first = np.flatnonzero(np.diff(here, prepend=-1))
        low = np.minimum.reduceat(windows[places[at : at + CHUNK]], first, axis=0)
        lows[here[first]] = np.minimum(lows[here[first]], low)
    bands = len(weights)
    keys = mix((lows.reshape(n, bands, -1) * weights).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
    keys = keys[count > 0].view(np.int64).ravel()
    offsets = np.concatenate([[0], np.cumsum(np.where(count > 0, bands, 0))]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            part.column("doc_id"), pa.array(count), pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()),
            *map(pa.array, digests), pa.ListArray.from_arrays(offsets, pa.array(keys)),
        ],
        ["doc_id", "n_shingles", "n_bytes", "set_a", "set_b", "bands"],
    )


def links_across(table: pa.Table, size: int, percent: int) -> list[tuple[int, int]]:
    """Links between the probes and the other texts of a block, one for each probe and component.

    The probes' shingles are marked one after the other; the marks under another text's shingles
    count what the two have in common.
    """
    keys, texts = [], 0
    for part in table.select(["text"]).combine_chunks().to_batches():
        for some in slices(part, "text"):
            for at in range(0, some.num_rows, 1 << _ROW_BITS):
                here = some.slice(at, 1 << _ROW_BITS)
                found = distinct_shingles(here.column("text"), size)
                keys.append(((found >> _HASH_BITS).astype(np.int64) + texts, found & np.uint64((1 << int(_HASH_BITS)) - 1)))
                texts += here.num_rows
    owner, hashes = (np.concatenate(k) for k in zip(*keys))
    names, shingle = np.unique(hashes, return_inverse=True)
    count = np.bincount(owner, minlength=texts)
    ends = np.cumsum(count)
    probe, rep, label = (table.column(c).to_numpy() for c in ("probe", "rep", "label"))
    others = np.flatnonzero(~probe & (count > 0))
    theirs = shingle[np.repeat(~probe, count)]
    starts = np.cumsum(count[others]) - count[others]
    marks, links = np.zeros(len(names), np.int32), []
    for p in np.flatnonzero(probe) if len(others) else ():
        mine = shingle[ends[p] - count[p] : ends[p]]
        marks[mine] = 1
        common = np.add.reduceat(marks[theirs], starts)
        marks[mine] = 0
        hit = others[(100 * common >= percent * (count[p] + count[others] - common)) & (label[others] != label[p])]
        links += [(int(rep[p]), int(rep[hit[i]])) for i in np.unique(label[hit], return_index=True)[1]]
    return links


def _linked(size: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        links = links_across(block, size, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 48,
    rows: int = 6,
) -> DataFrame:
    """Groups of documents whose word shingles overlap by at least ``percent`` of their union.

    Signatures take ``bands * rows`` coordinates from two permutations; documents that agree in
    a whole band are compared on their full sets. At 80 percent a pair misses every band with a
    probability of about 5 in 10 million. Documents with equal sets are one class from the
    start and only its smallest id is compared. Candidates that meet over shared bands form
    neighbourhoods. PIONEERS of each are compared with all that they meet first, which joins a group
    of near copies at a cost in proportion to its size. Where a band's group still holds several
    components, the members outside its largest one are compared with all others. The comparisons run
    in blocks of texts, so that a text moves once a block and not once a pair, and every pair that
    could still join two components is compared.

    Returns doc_id, n_shingles (size of the set), component_id (smallest id reachable over
    links), kept (doc_id = component_id). A document without words, or without text, has no
    shingles and no links. Rows that share an id are one document; rows without an id come back
    unlinked and are kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_sign(shingle_words, bands, rows), SIGNATURE).checkpoint()
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"))
    members = filled.select("doc_id", "set_a", "set_b", "n_bytes", "bands").join(classes, ["set_a", "set_b"])
    chosen = members.where("doc_id = rep").select("rep", "n_bytes", F.explode("bands").alias("band"))
    found = members.select("doc_id", "rep").join(_components(texts, chosen, shingle_words, percent), F.col("rep") == F.col("node"), "left")
    found = found.select(F.col("doc_id").alias("id"), F.coalesce("component", "rep").alias("component")).distinct()
    out = signed.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("id"), "left")
    component = F.coalesce("component", "doc_id")
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _components(texts: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """node, component of all candidates that have a confirmed link.

    A candidate's home is the smallest id that it shares a band with. Near copies meet in many bands
    but reach the same few ids, so their texts come together in a few places instead of in every band.
    """
    ends = groups.groupBy("band").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    groups = groups.join(ends.select("band", "low"), "band").checkpoint()
    homes = groups.groupBy("rep").agg(F.min("low").alias("home"))
    groups = groups.drop("low").join(homes, "rep").checkpoint()
    texts = texts.join(groups.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi").checkpoint()
    order = Window.partitionBy("home").orderBy(F.xxhash64("rep"), "rep")
    pioneers = groups.select("home", "rep").distinct().withColumn("k", F.row_number().over(order)).where(F.col("k") <= PIONEERS)
    groups = groups.join(pioneers.select("rep", "k"), "rep", "left").withColumn("asks", F.col("k").isNotNull()).drop("k").checkpoint()
    label = connected_components(_links(groups.withColumn("label", F.col("rep")), texts, size, percent))

    groups = groups.join(label, F.col("rep") == F.col("node"), "left").withColumn("label", F.coalesce("component", "rep"))
    count = groups.groupBy("band", "label").agg(F.count("*").alias("members"))
    largest = count.groupBy("band").agg(F.max(F.struct("members", "label")).alias("top"), F.count("*").alias("labels"))
    split = groups.join(largest.where("labels > 1").select("band", F.col("top.label").alias("top")), "band")
    split = split.withColumn("asks", ~F.col("asks") & (F.col("label") != F.col("top"))).checkpoint()
    links = _links(split, texts, size, percent)
    return connected_components(label.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _links(groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between members that ask and those of another label that they share a band with.

    The texts of a home's askers and of all that these meet are dealt over blocks; each asker's
    block is compared with each of the others'.
    """
    asking = groups.where("asks")
    homes = _dealt(asking.select("rep", "n_bytes", "label", "home").distinct(), "home", "p").checkpoint()
    where = asking.select("band", "rep").join(homes.select("rep", "home", "p"), "rep").select("band", "home", "p").distinct()
    others = groups.select("band", "rep", "n_bytes", "label").join(where, "band").drop("band").distinct()
    others = _dealt(others.withColumn("block", F.xxhash64("home", "p")), "block", "o").select("rep", "label", "block", "o", "os").checkpoint()
    probes = homes.withColumn("block", F.xxhash64("home", "p")).join(others.select("block", "os").distinct(), "block").select(
        "rep", "label", "block", F.explode(F.sequence(F.lit(1), "os")).alias("o"), F.lit(True).alias("probe")
    )
    rows = probes.unionByName(others.select("rep", "label", "block", "o", F.lit(False).alias("probe")))
    blocks = rows.join(texts.withColumnRenamed("doc_id", "rep"), "rep")
    return blocks.groupBy("block", "o").applyInArrow(_linked(size, percent), "a long, b long").distinct()


def _dealt(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Each key's rows dealt over blocks of about BLOCK_BYTES: the row's block, from 1, and their number."""
    blocks = F.ceil(F.sum("n_bytes") / BLOCK_BYTES).cast("int")
    total = rows.groupBy(key).agg(F.greatest(blocks, F.lit(1)).alias(f"{name}s"))
    return rows.join(total, key).withColumn(name, (F.pmod(F.xxhash64("rep"), F.col(f"{name}s")) + 1).cast("int"))
