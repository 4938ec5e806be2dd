"""Positions and fresh ids without a single-task window.

A window with no ``partitionBy`` moves every row into one task, and a window partitioned by
a hot key (one worker holding a third of all jobs) does nearly the same. These helpers
number rows with work spread over all tasks:

* :func:`with_global_rank` range-partitions on the sort order, numbers rows inside each
  range, and adds the sizes of the earlier ranges (a table with one row per partition).
* :func:`with_rank_within` turns a global rank over ``group, order`` into a rank inside
  each group by subtracting the group's first position (a partial aggregation).
* :func:`with_fresh_ids` gives dense new ids above a start value in the rows' existing
  partitions, with no shuffle at all.

The numbered rows are written once as a table in the shared checkpoint folder before
their numbers are used twice (once to size the partitions, once to offset them), so a task
that is rerun after an executor loss cannot renumber rows that were already counted, and
the input is computed only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitledger.sources.tables import write_snapshot

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
_MASK = (1 << _POSITION_BITS) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _number_in_partitions(df: DataFrame, rank_col: str, base: int) -> DataFrame:
    """Number rows 1..N in partition order, then by row order inside each partition."""
    tagged = write_snapshot(df.withColumn("_mono", F.monotonically_increasing_id()), "numbered_rows")
    part = F.shiftrightunsigned(F.col("_mono"), _POSITION_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per input partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    pos = F.col("_mono").bitwiseAND(F.lit(_MASK))
    return numbered.withColumn(rank_col, F.col("_offset") + pos + F.lit(base + 1)).drop(
        "_mono", "_part", "_offset"
    )


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key), so positions do not depend
    on how the input is split.
    """
    ranged = df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order)
    ranked = _number_in_partitions(ranged, rank_col, 0)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def with_rank_within(
    df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank", rank_type: str = "int"
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row inside its ``group`` under ``order``.

    Use ``rank_type="bigint"`` where a group can have more than two billion rows.
    """
    full_order = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranked = df.repartitionByRange(_partitions(df), *full_order).sortWithinPartitions(*full_order)
    ranked = _number_in_partitions(ranked, "_global", 0)
    keys = [f"_g{i}" for i in range(len(group))]
    starts = ranked.groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(
        F.min("_global").alias("_start")
    )
    joined = ranked.join(starts, [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)])
    return joined.select(
        *df.columns, (F.col("_global") - F.col("_start") + 1).cast(rank_type).alias(rank_col)
    )


def with_fresh_ids(df: DataFrame, id_col: str, above: int, order: list[Column] | None = None) -> DataFrame:
    """Add ``id_col`` holding distinct ids ``above + 1 .. above + N``.

    With ``order`` the ids follow that order (range-partitioned numbering); without it rows
    are numbered where they are, with no shuffle.
    """
    if order:
        ranged = df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order)
        numbered = _number_in_partitions(ranged, id_col, above)
    else:
        numbered = _number_in_partitions(df, id_col, above)
    return numbered.withColumn(id_col, F.col(id_col).cast("long"))


def top_n_ranked(df: DataFrame, order: list[Column], n: int | None, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows under ``order`` with their rank, or every row ranked when ``n`` is None.

    With ``n`` the plan is a per-partition top-n merged in one task (``TakeOrderedAndProject``);
    only ``n`` rows reach the final window.
    """
    if n is None:
        return with_global_rank(df, order, rank_col)
    top = df.orderBy(*order).limit(int(n))
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
