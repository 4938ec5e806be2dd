"""Which scenes need work: backlog, feed gate, next batch, retries and reprocessing.

Claiming one row per call becomes set operations over whole tables: anti joins against the
ledger for "not yet processed", and a top-n (per-partition top-n, merged in one task) or a
distributed global rank for the order in which workers take the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.functions import uri
from orbitledger.operators.ordering import top_n_ranked

BACKLOG_COLUMNS = ["src_product_id", "product_uri", "tile_name", "acquisition_time"]
BACKLOG_SCHEMA = "src_product_id bigint, product_uri string, tile_name string, acquisition_time timestamp_ntz"
# A whole value that is one JSON string; Spark's own JSON functions ignore text behind it.
JSON_STRING = r'^\s*"([^"\\]|\\.)*"\s*\z'


def staged_bodies(staged: DataFrame) -> DataFrame:
    """Staged ``id, uri_body`` once per id.

    Staged rows with one id are identical copies, so a distinct over the two columns is
    exact, and it stays a hash aggregation with map-side combining.
    """
    return staged.select("id", "uri_body").distinct()


def scene_columns(body: Column) -> list[Column]:
    """Product URI, tile and sensing time of a staged body, as the work sets show them."""
    return [
        uri.product_uri(body).alias("product_uri"),
        uri.tile_name(body).alias("tile_name"),
        uri.acquisition_time(body).alias("acquisition_time"),
    ]


def matching_staged(staged: DataFrame, pattern: str) -> DataFrame:
    """Distinct staged scenes whose body matches ``%pattern%`` (``_`` and ``%`` are wildcards)."""
    return staged_bodies(staged.where(F.col("uri_body").like(f"%{pattern}%")))


def backlog(staged: DataFrame, executions: DataFrame, pattern: str = "MSIL1C") -> DataFrame:
    """Staged scenes matching ``pattern`` that no ledger row names, whatever the processor."""
    held = executions.select(F.col("src_product_id").alias("id"))
    fresh = matching_staged(staged, pattern).join(held, "id", "left_anti")
    return fresh.select(F.col("id").alias("src_product_id"), *scene_columns(F.col("uri_body")))


def backlog_by_processor(
    staged: DataFrame, executions: DataFrame, processors: Sequence[int], pattern: str = "MSIL1C"
) -> DataFrame:
    """Per listed processor, the matching staged scenes it holds no ledger row for."""
    if not processors:
        raise ValueError("at least one processor id is needed")
    ids = F.array(*[F.lit(int(p)) for p in processors])
    scenes = matching_staged(staged, pattern).select(
        F.explode(F.array_distinct(ids)).alias("processor_id"), F.col("id").alias("src_product_id"), "uri_body"
    )
    held = executions.select("processor_id", "src_product_id")
    fresh = scenes.join(held, ["processor_id", "src_product_id"], "left_anti")
    return fresh.select("processor_id", "src_product_id", *scene_columns(F.col("uri_body")))


def feed_is_on(settings: DataFrame) -> DataFrame:
    """A single row when the ``power`` setting is the JSON string ``on``; no row otherwise."""
    power = settings.where(
        (F.col("variable_name") == F.lit("power"))
        & (F.get_json_object(F.col("value"), "$") == F.lit("on"))
        & F.col("value").rlike(JSON_STRING)
    )
    return power.select(F.lit(True).alias("_feed_on")).limit(1)


def gate_feed(work: DataFrame, settings: DataFrame) -> DataFrame:
    """Pass ``work`` through only while the feed switch is on (missing or invalid means off).

    A semi join without a key against the flag, which holds at most one row (``limit(1)``):
    broadcasting it is always safe, and each work row is checked against that single row,
    which amounts to a filter. No shuffle of the work side is needed.
    """
    return work.join(F.broadcast(feed_is_on(settings)), how="left_semi")


def default_priority() -> list[Column]:
    """Tile by tile, newest sensing first."""
    return [F.col("tile_name").asc_nulls_last(), F.col("acquisition_time").desc_nulls_last()]


def priority_from(keys: Iterable[tuple[str, str]]) -> list[Column]:
    """Sort columns from ``(column, "asc" | "desc")`` pairs, NULLs last in each."""
    cols = []
    for name, direction in keys:
        d = direction.lower()
        if d not in ("asc", "desc"):
            raise ValueError(f"direction must be asc or desc, not {direction!r}")
        cols.append(F.col(name).asc_nulls_last() if d == "asc" else F.col(name).desc_nulls_last())
    return cols


def next_batch(
    work: DataFrame,
    n: int | None,
    priority: list[Column] | Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The first ``n`` work rows under ``priority`` with their rank; ties go to the lower id.

    ``priority`` is a list of sort columns, or a function that adds a ``priority`` column to
    sort on (ascending); the default takes tiles in order and the newest scene first.
    """
    if callable(priority):
        work = priority(work)
        order = [F.col("priority").asc_nulls_last()]
    else:
        order = list(priority) if priority else default_priority()
    order = order + [F.col("src_product_id").asc()]
    ranked = top_n_ranked(work, order, n)
    return ranked.select("rank", *BACKLOG_COLUMNS)


def retry_pool(
    executions: DataFrame, staged: DataFrame, processor_id: int, retry_limit: int | None = None
) -> DataFrame:
    """A processor's failed jobs on staged scenes, below ``retry_limit`` attempts if given."""
    failed = executions.where(
        (F.col("processor_id") == F.lit(processor_id)) & (F.col("status") == F.lit("failed"))
    )
    if retry_limit is not None:
        failed = failed.where(F.coalesce(F.col("attempts"), F.lit(0)) < F.lit(retry_limit))
    scenes = staged_bodies(staged).withColumnRenamed("id", "scene_id")
    joined = failed.join(scenes, F.col("src_product_id") == F.col("scene_id"))
    return joined.select(
        F.col("id").alias("job_id"), "src_product_id", uri.product_uri("uri_body").alias("product_uri"), "attempts"
    )


def retry_candidates(
    executions: DataFrame,
    staged: DataFrame,
    processor_id: int,
    n: int | None = None,
    retry_limit: int | None = None,
) -> DataFrame:
    """Failed jobs to retry, fewest attempts first (NULLs last), then by job id."""
    pool = retry_pool(executions, staged, processor_id, retry_limit)
    order = [F.col("attempts").asc_nulls_last(), F.col("job_id").asc()]
    return top_n_ranked(pool, order, n)


def reprocess_pool(executions: DataFrame, staged: DataFrame, old_id: int, new_id: int) -> DataFrame:
    """Old-processor jobs on staged scenes whose scene the new processor does not hold."""
    old = executions.where(F.col("processor_id") == F.lit(old_id))
    held = executions.where(F.col("processor_id") == F.lit(new_id)).select("src_product_id")
    scenes = staged_bodies(staged).withColumnRenamed("id", "scene_id")
    joined = old.join(held, "src_product_id", "left_anti").join(
        scenes, F.col("src_product_id") == F.col("scene_id")
    )
    return joined.select(
        F.col("id").alias("job_id"),
        "src_product_id",
        "processor_id",
        uri.product_uri("uri_body").alias("product_uri"),
        F.nullif(F.col("dst_path"), F.lit("")).alias("old_prod_uri"),
    )


def reprocess_candidates(
    executions: DataFrame, staged: DataFrame, old_id: int, new_id: int, n: int | None = None
) -> DataFrame:
    """Jobs of ``old_id`` that ``new_id`` should redo, in job id order."""
    pool = reprocess_pool(executions, staged, old_id, new_id)
    return top_n_ranked(pool, [F.col("job_id").asc()], n)


WORK_COLUMNS = ["action", "rank", "job_id", "src_product_id", "product_uri", "old_prod_uri"]


def work_list(
    actions: Sequence[str],
    *,
    staged: DataFrame,
    executions: DataFrame,
    settings: DataFrame,
    n: int | None,
    processor_id: int | None = None,
    old_id: int | None = None,
    new_id: int | None = None,
    pattern: str = "MSIL1C",
) -> DataFrame:
    """Process, retry and update work in one shape. Only new work is gated by the feed switch."""
    parts = []
    for action in actions:
        if action == "process":
            work = gate_feed(backlog(staged, executions, pattern), settings)
            part = next_batch(work, n).select(
                "rank", F.lit(None).cast("long").alias("job_id"), "src_product_id", "product_uri",
                F.lit(None).cast("string").alias("old_prod_uri"),
            )
        elif action == "retry":
            if processor_id is None:
                raise ValueError("retry work needs processor_id")
            part = retry_candidates(executions, staged, processor_id, n).select(
                "rank", "job_id", "src_product_id", "product_uri", F.lit(None).cast("string").alias("old_prod_uri")
            )
        elif action == "update":
            if old_id is None or new_id is None:
                raise ValueError("update work needs old_id and new_id")
            part = reprocess_candidates(executions, staged, old_id, new_id, n).select(
                "rank", "job_id", "src_product_id", "product_uri", "old_prod_uri"
            )
        else:
            raise ValueError(f"unknown action {action!r}")
        parts.append(part.select(F.lit(action).alias("action"), "*"))
    if not parts:
        raise ValueError("no actions given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*WORK_COLUMNS)


def backlog_by_tile(backlog_rows: DataFrame) -> DataFrame:
    """Pending new scenes per tile with their sensing range."""
    return backlog_rows.groupBy("tile_name").agg(
        F.count(F.lit(1)).alias("pending"),
        F.min("acquisition_time").alias("first_time"),
        F.max("acquisition_time").alias("last_time"),
    )


def tile_progress(staged: DataFrame, executions: DataFrame, processor_id: int) -> DataFrame:
    """Per tile: staged Level-1C scenes, how many this processor has not started, and its statuses."""
    scenes = staged_bodies(staged.where(F.instr(F.col("uri_body"), uri.L1C_MARKER) > 0)).select(
        "id", uri.tile_name("uri_body").alias("tile_name")
    )
    mine = executions.where(F.col("processor_id") == F.lit(processor_id)).select(
        F.col("src_product_id").alias("id"), F.col("status").alias("job_status")
    )
    # A scene may have several jobs: bring them to one row per scene, then count plainly.
    statuses = ("running", "canceled", "failed", "finished", "skipped")
    per_scene = scenes.join(mine, "id", "left").groupBy("tile_name", "id").agg(
        (F.count("job_status") == 0).alias("not_started"),
        *[F.coalesce(F.bool_or(F.col("job_status") == s), F.lit(False)).alias(s) for s in statuses],
    )
    return per_scene.groupBy("tile_name").agg(
        F.count(F.lit(1)).alias("staged"),
        *[F.count_if(F.col(c)).alias(c) for c in ("not_started", *statuses)],
    )
