"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has one bit per bit position of the shingle hashes: set if more than half of
the shingles' hashes have it set. Documents are near copies when their fingerprints differ
in at most four of the 64 bits.

Links are found around anchor points. The 64 bits are cut into three blocks, so two linked
fingerprints differ in at most one bit of some block. The anchors of a block are the 4,096
words of the binary Golay code: every 23-bit value lies within three bits of exactly one of
them. If one fingerprint lies within three bits of an anchor, its partner lies within four.
So each fingerprint is sent to every anchor within four bits (5.3 per block on average) and
is compared only with those that meet it there. No link can be missed.

Anchors where many fingerprints meet are split the same way by the anchors of the other two
blocks. Near copies of one text can still meet in large numbers there. Such a group is cut into
parts of limited size, and every two parts are compared in a group of their own, so no task
gets an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.llm.components import connected_components
from orbitledger.sources.tables import write_snapshot

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4  # the three blocks and the radii below hold for up to this many differing bits

BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
CODE_BITS, CHECK_BITS, COVERING_RADIUS = 23, 11, 3
GENERATOR = 0b110001110101  # generator polynomial of the binary Golay code


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a whole text as a long.

    A to Z are lower-cased and words are split at ASCII white space. Repeated shingles count
    each time. A text with fewer words is one shingle; a null or blank text gives 0.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(_fingerprints(batch.to_pylist(), shingle_words).view(np.int64))

    return F.arrow_udf(run, "bigint")(text.cast("binary"))


def _fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = (text or b"").lower().split()
        joined = b" ".join(words)
        if len(words) <= shingle_words:
            hashes.append(np.array([digest(joined, HASH_SEED)] if words else [], dtype=np.uint64))
        else:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = [0, *ends[:-shingle_words].tolist()]
            spans = zip(starts, (ends[shingle_words - 1 :] - 1).tolist())
            hashes.append(np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=np.uint64))
        counts.append(len(hashes[-1]))
    return _majority_bits(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.array(counts, dtype=np.int64))


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits set in over half of each text's hashes.

    Eight one-byte counters share a 64-bit word, so hashes are summed in runs of at most 255.
    """
    found = np.zeros(len(counts), dtype=np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return found
    runs = -(-counts[some] // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    run_starts = np.repeat(np.cumsum(counts[some]) - counts[some], runs) + 255 * within
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        summed = np.add.reduceat(lanes, run_starts).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(summed.astype(np.int64), first_run, axis=0)
        bits = (2 * ones > counts[some, None]).astype(np.uint64) << (np.arange(8, dtype=np.uint64) * np.uint64(8))
        found[some] |= bits.sum(axis=1, dtype=np.uint64) << np.uint64(shift)
    return found


@cache
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainder of each single bit; error patterns of up to five bits by remainder and weight; their starts."""
    remainders = []
    for bit in range(CODE_BITS):
        value = 1 << bit
        for high in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
            if value >> high & 1:
                value ^= GENERATOR << (high - CHECK_BITS)
        remainders.append(value)
    patterns = [sum(1 << b for b in c) for w in range(COVERING_RADIUS + 3) for c in combinations(range(CODE_BITS), w)]
    patterns = np.array(patterns, dtype=np.int64)
    remainder = _remainder(patterns, np.array(remainders))
    order = np.lexsort((np.bitwise_count(patterns), remainder))
    patterns = patterns[order]
    key = remainder[order] * 8 + np.bitwise_count(patterns)
    starts = np.searchsorted(key, np.arange((1 << CHECK_BITS) * 8 + 1))
    return np.array(remainders), patterns, starts


def _remainder(values: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    found = np.zeros_like(values)
    for bit, remainder in enumerate(remainders):
        found ^= (values >> bit & 1) * remainder
    return found


def anchors_within(values: np.ndarray, radius: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor within ``radius`` (at most five) bits of each value: value number, anchor, distance."""
    remainders, patterns, starts = _code()
    row = _remainder(values, remainders) * 8
    first, count = starts[row], starts[row + radius + 1] - starts[row]
    owner = np.repeat(np.arange(len(values)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    return owner, values[owner] ^ patterns[at], np.bitwise_count(patterns[at]).astype(np.int64)


def _block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    first, bits = BLOCKS[block]
    return (fingerprints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << bits) - 1)


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send fingerprints to their anchors; ``beyond`` says how far outside the covering radius one is."""
    for batch in batches:
        fingerprints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        for part in np.array_split(fingerprints, len(fingerprints) // 100_000 + 1):
            for block in range(len(BLOCKS)):
                owner, anchor, distance = anchors_within(_block(part, block), COVERING_RADIUS + 1)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor * len(BLOCKS) + block,
                    "beyond": np.maximum(distance - COVERING_RADIUS, 0),
                    "fingerprint": part[owner],
                })


def _replicate_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a crowded anchor by the anchors of the other blocks.

    A pair that differs in no bit of the first block differs in at most two of another one; a
    pair that differs in one bit there, in at most one. A fingerprint outside the covering
    radius of the first anchor can only be in pairs of the second kind.
    """
    for batch in batches:
        first, beyond, fingerprints = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
        for rows in np.array_split(np.arange(len(first)), len(first) // 20_000 + 1):
            for block in range(len(BLOCKS)):
                own = rows[first[rows] % len(BLOCKS) != block]
                owner, anchor, _ = anchors_within(_block(fingerprints[own], block), COVERING_RADIUS + 2 - beyond[own])
                yield pa.RecordBatch.from_pydict({
                    "anchor": first[own][owner],
                    "second": anchor * len(BLOCKS) + block,
                    "fingerprint": fingerprints[own][owner],
                })


def _link_group(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the number of the first one in its component within the group.

    Compares 512 fingerprints at a time with 4,096 of the later ones, so memory beyond a few
    numbers per fingerprint does not grow with the group. Where all 512 are known to be in one
    component, its other members are left out: a group of near copies takes few comparisons.
    """
    root = np.arange(len(fingerprints))
    left = root.copy()
    while len(left):
        head, later, alone, merged = left[:512], left, len(left[:512]), False
        if len(head) > 1 and (root[head] == root[head[0]]).all():
            later, alone = left[root[left] != root[head[0]]], 0
        for start in range(0, len(later), 4096):
            rest = later[start : start + 4096]
            close = np.bitwise_count(fingerprints[head][:, None] ^ fingerprints[rest][None, :]) <= max_bits
            if np.count_nonzero(close) > (0 if start else alone):  # in the first part, each is close to itself
                merged |= _merge(root, head, rest, close)
        left = left[512:]
        if merged:
            while (root[root] != root).any():
                root = root[root]
            left = left[np.argsort(root[left], kind="stable")]  # members of one component come together
    return root


def _merge(root: np.ndarray, head: np.ndarray, rest: np.ndarray, close: np.ndarray) -> bool:
    """Join the components of those that are close; says if any were apart. Roots may then have roots."""
    rows = np.flatnonzero((close & (root[head][:, None] != root[rest][None, :])).any(axis=1))
    for row in rows:
        members = np.append(rest[close[row]], head[row])
        tops = root[members]
        while (root[tops] != tops).any():
            tops = root[tops]
        root[tops] = root[members] = tops.min()
    return len(rows) > 0


def _in_parts(groups: DataFrame, together: int) -> DataFrame:
    """Add ``pair`` so that no (anchor, second, pair) has many more than ``together`` fingerprints.

    A larger group is cut into parts of half that size. Each fingerprint is sent to every pair
    of parts that has its own part in it, so any two of the group still meet.
    """
    keys = ["anchor", "second"]
    parts = F.ceil(2 * F.col("count") / together).alias("parts")
    # At most one row for every ``together`` rows of the groups.
    large = groups.groupBy(keys).count().where(F.col("count") > together).select(*keys, parts)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: other != F.col("own"))
    pairs = F.transform(others, lambda other: F.least("own", other) * F.col("parts") + F.greatest("own", other))
    sent = groups.join(F.broadcast(large), keys, "left").withColumn("own", own)
    whole = F.array(F.lit(-1).cast("bigint"))
    return sent.select(*keys, F.explode(F.coalesce(pairs, whole)).alias("pair"), "fingerprint")


def link_fingerprints(
    fingerprints: DataFrame, max_bits: int = MAX_BITS, crowded: int = 50_000, together: int = 200_000
) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    Takes distinct fingerprints (column ``fingerprint``). Within a group of mutual near
    copies the edges form a tree instead of listing every pair; components are the same.
    Anchors with more than ``crowded`` fingerprints are split by the anchors of other blocks,
    and what still has more than ``together`` is compared in parts.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    schema = "anchor bigint, beyond bigint, fingerprint bigint"
    sent = write_snapshot(fingerprints.select("fingerprint").mapInArrow(_replicate, schema), "fingerprint_anchors")
    # One row per anchor at most (3 * 4,096), so the table of crowded anchors can be broadcast.
    busy = F.broadcast(sent.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor"))
    none = F.lit(-1).cast("bigint")
    once = sent.join(busy, "anchor", "left_anti").select("anchor", none.alias("second"), none.alias("pair"), "fingerprint")
    again = sent.join(busy, "anchor", "left_semi").select("anchor", "beyond", "fingerprint")
    again = again.mapInArrow(_replicate_again, "anchor bigint, second bigint, fingerprint bigint")

    def link(group: pa.Table) -> pa.Table:
        found = np.sort(group.column("fingerprint").to_numpy())
        root = _link_group(found.view(np.uint64), max_bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": found[moved], "b": found[root[moved]]})

    groups = once.unionByName(_in_parts(again, together)).groupBy("anchor", "second", "pair")
    return groups.applyInArrow(link, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document row.

    ``component_id`` is the smallest doc_id among all documents reachable over links, the
    document itself included (null if all of them lack an id). Texts without words share
    fingerprint 0 and are linked like any others. An empty table gives no rows.
    """
    own = write_snapshot(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    return own.join(_components(own, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _components(own: DataFrame, max_bits: int) -> DataFrame:
    """The component of every distinct fingerprint, with the smallest doc_id in it."""
    distinct = write_snapshot(own.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    grouped = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    known = distinct.join(grouped, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    return known.join(smallest, "component").select("fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group is kept.

    The document with the smallest id stays; a row without an id stays only if no other of
    its group has one. Of several rows with the same id and text, one stays. All columns are
    kept as they are.
    """
    content = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    own = docs.select("doc_id", content.alias("content"), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    own = write_snapshot(own, "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")
    first = own.join(_components(own, max_bits), "fingerprint").groupBy("component").agg(F.min(row).alias("row"))
    copies = own.groupBy("doc_id", "content").agg(F.count(F.lit(1)).alias("rows"))
    first = first.select(F.col("row.doc_id").alias("_id"), F.col("row.content").alias("_content"))
    chosen = first.join(copies, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_content") == F.col("content")))
    chosen = chosen.select("_id", "_content", "rows")
    # As one column, the documents may have columns of any name.
    whole = docs.select("doc_id", content.alias("content"), F.struct("*").alias("document"))
    kept = whole.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")))
    # Only documents stored more than once need their text shuffled to drop the further copies.
    once = kept.where("rows = 1").select("document.*")
    return once.unionByName(kept.where("rows > 1").dropDuplicates(["_id", "_content"]).select("document.*"))
