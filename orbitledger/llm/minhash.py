"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct word shingles. Two documents are linked when the sets
share at least four fifths of their union. Every set gets a signature of 32 components, each
the smallest shingle hash under another mixing, cut to 16 bits. Two sets with similarity s
agree in each component with probability s.

Candidates are all pairs whose signatures differ in at most 15 components; a pair of similarity 0.8
is beyond that once in 7,000 times. The signature is split into eight chunks of four
components, so by the pigeonhole principle some chunk of a candidate pair has at most one
error. Each chunk is therefore indexed four times, with each component left out once, and a
pair meets in at least one of the 32 indexes. Candidates that hang together form a cluster.

Only documents in clusters have their whole sets compared. There each set is compared with
those that no link has reached yet, so a group of many near copies takes few comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitledger.llm.batches import text_parts
from orbitledger.llm.components import connected_components
from orbitledger.llm.groups import by_group, in_parts, whole_groups
from orbitledger.sources.tables import write_snapshot

COMPONENTS, CHUNK = 32, 4
MOST_ERRORS = 2 * COMPONENTS // CHUNK - 1
# Odd multipliers that mix the shingle hashes anew for every component.
_MIX = np.random.default_rng(32).integers(0, 1 << 63, COMPONENTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = np.uint64(0x1111111111111111)


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; none without words.

    A to Z are lower-cased, words are split at ASCII white space, and a text of fewer words
    is one shingle.
    """
    words = (text or b"").lower().split()
    joined, digest = b" ".join(words), xxhash.xxh3_64_intdigest
    if len(words) <= shingle_words:
        return np.array([digest(joined)] if words else [], dtype=np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    spans = zip(starts, (ends[shingle_words - 1 :] - 1).tolist())
    return np.unique(np.array([digest(joined[a:b]) for a, b in spans], dtype=np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit components for each set (no set may be empty)."""
    hashes = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), COMPONENTS), dtype=np.uint16)
    for n, factor in enumerate(_MIX):
        found[:, n] = np.minimum.reduceat(hashes * factor, starts) >> np.uint64(16) & np.uint64(0xFFFF)
    return found


def _sketches(signature: np.ndarray) -> np.ndarray:
    """The last four bits of every component, 16 to a 64-bit word."""
    bits = (signature & 15).astype(np.uint64).reshape(len(signature), -1, 16)
    return (bits << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64)


def _errors(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many components each sketch differs from ``one`` (at most as many as the full ones do)."""
    x = one ^ others
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    return np.bitwise_count(x & _LOW_BITS).sum(axis=1)


def _describe(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_parts(batch.column("text")):
                sets = [shingle_set(t, shingle_words) for t in texts]
                some = [n for n, s in enumerate(sets) if len(s)]
                node, signature = [None] * len(sets), [None] * len(sets)
                for n, own in zip(some, signatures([sets[n] for n in some]) if some else ()):
                    node[n] = xxhash.xxh3_64_intdigest(sets[n].tobytes()) - (1 << 63)
                    signature[n] = own.tobytes()
                part = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "content": part.column("content"),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "node": pa.array(node, pa.int64()),
                    "signature": pa.array(signature, pa.binary()),
                })

    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each signature to its 32 indexes; the key holds the other three components of the chunk."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, COMPONENTS)
        sketch = _sketches(signature).view(np.int64)
        wide = signature.astype(np.int64)
        for left_out in range(COMPONENTS):
            first = left_out - left_out % CHUNK
            key = np.full(len(wide), left_out)
            for n in range(first, first + CHUNK):
                key = key if n == left_out else key << 16 | wide[:, n]
            yield pa.RecordBatch.from_pydict({"key": key, "node": batch.column("node"), "low": sketch[:, 0], "high": sketch[:, 1]})


def first_reached(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` members, the number of the first member of its component.

    ``near(member, others)`` says which of ``others`` are linked to ``member``. Every member
    is compared only with those that no link has reached yet.
    """
    root = np.arange(size)
    left = np.arange(size)
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            close = near(reached.pop(), left)
            found = left[close]
            root[found] = first
            reached.extend(found.tolist())
            left = left[~close]
    return root


def _link_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie members of each index group whose signatures are close to the first of their component."""
    for table, starts in whole_groups(batches, ["key", "pair"]):
        sizes = np.diff(starts)
        node = table.column("node").to_numpy()
        sketch = np.stack([table.column(c).to_numpy() for c in ("low", "high")], axis=1).view(np.uint64)
        twos = starts[:-1][sizes == 2]
        twos = twos[_errors(sketch[twos], sketch[twos + 1]) <= MOST_ERRORS]
        a, b = [node[twos]], [node[twos + 1]]
        for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            own = sketch[start : start + size]
            root = first_reached(size, lambda x, others: _errors(own[x], own[others]) <= MOST_ERRORS)
            moved = np.flatnonzero(root != np.arange(size))
            a.append(node[start + moved])
            b.append(node[start + root[moved]])
        yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})


def _sets(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_parts(batch.column("text")):
                part = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_pydict({
                    "cluster": part.column("cluster"),
                    "node": part.column("node"),
                    "hashes": pa.array([shingle_set(t, shingle_words).tobytes() for t in texts], pa.binary()),
                })

    return run


def _link_sets(percent: int) -> Callable:
    def links(sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        inside = np.zeros(len(known), dtype=bool)

        def near(one: int, others: np.ndarray) -> np.ndarray:
            fits = 100 * np.minimum(sizes[one], sizes[others]) >= percent * np.maximum(sizes[one], sizes[others])
            some = others[fits]
            if len(some):
                own = numbers[starts[one] : starts[one] + sizes[one]]
                inside[own] = True
                first = np.cumsum(sizes[some]) - sizes[some]
                at = np.arange(sizes[some].sum()) + np.repeat(starts[some] - first, sizes[some])
                shared = np.add.reduceat(inside[numbers[at]], first, dtype=np.int64)
                inside[own] = False
                fits[fits] = (100 + percent) * shared >= percent * (sizes[one] + sizes[some])
            return fits

        return first_reached(len(sets), near)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["cluster", "pair"]):
            a, b = [], []
            nodes, hashes = table.column("node").to_numpy(), table.column("hashes")
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                sets = [np.frombuffer(h, np.uint64) for h in hashes.slice(start, end - start).to_pylist()]
                root = links(sets)
                moved = np.flatnonzero(root != np.arange(len(root)))
                a.append(nodes[start + moved])
                b.append(nodes[start + root[moved]])
            yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    rows_together: int = 200_000,
    shingles_together: int = 4_000_000,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document row.

    Documents are linked when their shingle sets share at least ``percent`` (50 to 100) of
    their union; ``component_id`` is the smallest doc_id among all that links reach, the
    document itself included (null if all of them lack an id). Null, empty and blank texts
    have no shingles and are linked with nothing. Repeated rows are linked like other copies.
    An empty table gives no rows. Signatures find all but one in 7,000 of the links at
    exactly 80 %, fewer below that and nearly all above it.

    ``rows_together`` and ``shingles_together`` say how much one task compares at once; they
    change the cost, not the result.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    texts = docs.select("doc_id", F.xxhash64("text").alias("content"), F.col("text").cast("binary").alias("text"))
    described = "doc_id bigint, content bigint, n_shingles bigint, node bigint, signature binary"
    own = write_snapshot(texts.mapInArrow(_describe(shingle_words), described), "shingle_sets")
    # Equal sets are one node from here on; its first row stands for all.
    row = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content", "signature")).alias("row")
    nodes = write_snapshot(own.where("n_shingles > 0").groupBy("node").agg(row).select("node", "row.*"), "distinct_sets")

    sent = nodes.select("node", "signature").mapInArrow(_index, "key bigint, node bigint, low bigint, high bigint")
    sent = in_parts(write_snapshot(sent, "signature_index"), "key", "node", F.lit(1), rows_together)
    near = by_group(sent, ["key", "pair"]).mapInArrow(_link_signatures, "a bigint, b bigint")
    clusters = connected_components(near).select("node", F.col("component").alias("cluster"))

    chosen = nodes.join(clusters, "node").select("node", "cluster", F.col("doc_id").alias("_id"), F.col("content").alias("_content"))
    same_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content"))
    sets = texts.join(chosen, same_row).select("cluster", "node", "text")
    sets = write_snapshot(sets.mapInArrow(_sets(shingle_words), "cluster bigint, node bigint, hashes binary"), "candidate_sets")
    sets = in_parts(sets, "cluster", "node", F.length("hashes") / 8, shingles_together)
    links = by_group(sets, ["cluster", "pair"]).mapInArrow(_link_sets(percent), "a bigint, b bigint")

    known = nodes.select("node", "doc_id").join(connected_components(links), "node", "left")
    known = known.select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = own.join(known.join(least, "component").select("node", "component_id"), "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))
