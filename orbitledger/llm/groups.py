"""Working through large keyed groups in tasks of bounded size.

Rows that share a key often have to be compared with each other. Groups above a given weight
are cut into parts, and every two parts meet in a group of their own, so no task holds an
unbounded group and any two rows of a key still meet. Tasks then read rows sorted by group, many small groups
at a time, which costs far less than one call for each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.sources.tables import write_snapshot

MOST_BROADCAST_ROWS = 100_000


def in_parts(rows: DataFrame, key: str, member: str, weight: Column, together: int) -> DataFrame:
    """``rows`` with a column ``pair`` so that a (key, pair) weighs about ``together`` at most.

    ``key`` and ``member`` are long columns; rows of one member stay together. A group that is
    light enough has the single pair -1. Of a heavier one, each row is repeated for every pair
    of parts that has its own part in it.
    """
    parts = F.ceil(2 * F.col("_weight") / together).alias("_parts")
    heavy = rows.groupBy(key).agg(F.sum(weight).alias("_weight")).where(F.col("_weight") > together)
    heavy = write_snapshot(heavy.select(key, parts), "heavy_groups")
    found = heavy.count()
    whole = F.lit(-1).cast("bigint")
    if not found:
        return rows.withColumn("pair", whole)
    heavy = F.broadcast(heavy) if found <= MOST_BROADCAST_ROWS else heavy
    own = F.pmod(F.xxhash64(member), F.col("_parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1), lambda other: other != F.col("_own"))
    pairs = F.transform(others, lambda other: F.least("_own", other) * F.col("_parts") + F.greatest("_own", other))
    sent = rows.join(heavy, key, "left").withColumn("_own", own)
    return sent.select(*rows.columns, F.explode(F.coalesce(pairs, F.array(whole))).alias("pair"))


def by_group(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deal rows out by ``keys`` and sort them by the same columns, as ``whole_groups`` needs them."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with the row where each group starts and the number of rows at the end."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        first = tuple(batch.column(k)[0].as_py() for k in keys)
        if waiting and first != last:
            yield _table(waiting, keys)
            waiting = []
        last = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
        cut = int(starts[-1])
        if cut:
            yield _table([*waiting, batch.slice(0, cut)], keys)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _table(waiting, keys)


def _table(batches: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return table, np.append(_starts([table.column(k).to_numpy() for k in keys]), table.num_rows)


def _starts(columns: list[np.ndarray]) -> np.ndarray:
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[0] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)
