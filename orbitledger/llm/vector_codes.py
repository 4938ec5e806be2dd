"""Short codes for vectors by exact product quantization.

Vectors become whole numbers and are cut into equal parts. Each part position has a small
codebook, fitted by a few rounds of assigning parts to the nearest entry and averaging them.
A vector's code names the nearest entry of every part.

All arithmetic is exact, so codes do not depend on how rows are dealt to tasks or on the
order of sums. Dot products still run at the speed of float64 matrix products: whole numbers
are split into limbs so small that no sum of their products reaches 2^53, and the products of
limbs are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.sources.tables import write_snapshot

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LIMB_BITS = 20
# Larger components would take the squared distances of long vectors out of 64 bits.
MOST_COMPONENT = float(1 << 16)


def limbs(values: np.ndarray) -> list[np.ndarray]:
    """``values`` as float64 limbs of 20 bits, lowest first; only the last one has a sign."""
    found, rest = [], values
    while rest.size and (rest.min() < -(1 << LIMB_BITS) or rest.max() > 1 << LIMB_BITS):
        found.append((rest & ((1 << LIMB_BITS) - 1)).astype(np.float64))
        rest = rest >> LIMB_BITS
    return [*found, rest.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices, exact as long as the result fits 64 bits.

    Rows of ``a`` may have up to 4,096 numbers: 2^12 products below 2^40 stay below 2^53.
    """
    found = np.zeros((*a.shape[:-1], b.shape[-1]), dtype=np.int64)
    for n, left in enumerate(limbs(a)):
        for m, right in enumerate(limbs(b)):
            found += (left @ right).astype(np.int64) << LIMB_BITS * (n + m)
    return found


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry for every part of every vector.

    ``vectors``: (part, row, position); ``codebooks``: (part, entry, position). Of equally near
    entries, the first one counts.
    """
    own = (vectors * vectors).sum(axis=2)
    rest = (codebooks * codebooks).sum(axis=2)[:, None, :] - 2 * exact_products(vectors, codebooks.transpose(0, 2, 1))
    chosen = rest.argmin(axis=2)
    return chosen, own + np.take_along_axis(rest, chosen[:, :, None], axis=2)[:, :, 0]


def _in_parts(batch: pa.RecordBatch, length: int, rows: int = 2048) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few rows at a time, with their vectors as whole numbers by (part, row, position)."""
    width = -(-length // PARTS)
    for start in range(0, batch.num_rows, rows):
        some = batch.slice(start, rows)
        values = some.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(some.num_rows, length)
        whole = np.zeros((some.num_rows, PARTS * width), dtype=np.int64)
        whole[:, :length] = np.floor(values.astype(np.float64) * SCALE)
        yield some, whole.reshape(some.num_rows, PARTS, width).transpose(1, 0, 2)


def _sums(codebooks: np.ndarray, length: int) -> Callable:
    """Number and sum of the parts that each entry is nearest to, once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, width = codebooks.shape[1:]
        counts = np.zeros(PARTS * entries, dtype=np.int64)
        sums = np.zeros((PARTS * entries, width), dtype=np.int64)
        for batch in batches:
            for _, vectors in _in_parts(batch, length):
                slot = (nearest_entries(vectors, codebooks)[0] + np.arange(PARTS)[:, None] * entries).ravel()
                counts += np.bincount(slot, minlength=len(counts))
                np.add.at(sums, slot, vectors.reshape(len(slot), width))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "slot": used, "parts": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64())),
        })

    return run


def _encode(codebooks: np.ndarray, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, vectors in _in_parts(batch, length):
                chosen, distance = nearest_entries(vectors, codebooks)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": some.column("vec_id"),
                    "label": some.column("label"),
                    "code": pa.array([c.tobytes() for c in chosen.T.astype(np.uint8)], pa.binary()),
                    "error": distance.sum(axis=0),
                })

    return run


def fit_codebooks(vectors: DataFrame, length: int) -> np.ndarray:
    """Codebooks (part, entry, position) of usable vectors of one length.

    They start as the parts of the vectors with the smallest ids. Each round replaces an
    entry by the floor of the average of its parts; an entry without parts stays.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("vec_id", "label", "embedding")
    rows = pa.Table.from_pylist([r.asDict() for r in first.collect()]).combine_chunks().to_batches()[0]
    codebooks = next(_in_parts(rows, length))[1]
    entries, width = codebooks.shape[1:]
    for _ in range(ROUNDS):
        sums = vectors.select("embedding").mapInArrow(_sums(codebooks, length), "slot bigint, parts bigint, sums array<bigint>")
        totals = [F.sum(F.col("sums")[n].cast("decimal(20,0)")).alias(f"sum{n}") for n in range(width)]
        codebooks = codebooks.copy()
        # One row per entry of the codebooks, at most 16 * 64.
        for slot, parts, *total in sums.groupBy("slot").agg(F.sum("parts"), *totals).collect():
            codebooks[slot // entries, slot % entries] = [int(t) // parts for t in total]
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in order, as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def usable(embedding: Column) -> Column:
    """Whether a vector is there and all its components are numbers of a size that exact sums allow."""
    fine = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < MOST_COMPONENT, F.lit(False)))
    return F.coalesce(fine, F.lit(False))


def compress(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte per part), ``error`` and ``codebooks_sha256`` of every usable vector.

    ``error`` is the squared distance between the vector and what its code stands for, in
    units of 1/256. Null vectors and those with a component that is null, not finite or at
    least 65,536 in size take no part. Vectors of different lengths have codebooks of their
    own; a length that 16 does not divide is filled up with zeros. Repeated rows count each
    time. Without usable vectors there are no rows.
    """
    own = vectors.select("vec_id", "label", "embedding").where(usable(F.col("embedding")))
    schema = f"vec_id bigint, label {dict(own.dtypes)['label']}, code binary, error bigint"
    found = []
    for (length,) in own.select(F.size("embedding")).distinct().collect():
        some = own.where(F.size("embedding") == length)
        codebooks = fit_codebooks(some, length)
        digest = F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
        found.append(some.mapInArrow(_encode(codebooks, length), schema).select("*", digest))
    if not found:
        return own.sparkSession.createDataFrame([], f"{schema}, codebooks_sha256 string")
    return write_snapshot(reduce(DataFrame.unionByName, found), "vector_codes")


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the sum of ``error`` over all rows with an equal label, nulls together."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
