"""Cloud coverage mined from skip lines of the job log.

A coverage line holds ``Skip`` and any of ``dc:``, ``wc:``, ``sc:``, ``cc:`` (data, water,
snow and cloud cover) followed by a percentage. The log is the largest table, so it is
filtered on ``Skip`` at the scan before it meets the ledger and the staged scenes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitledger.functions import uri

METRICS = ("dc", "wc", "sc", "cc")


def metric_pattern(key: str) -> str:
    """``<key>:``, optional white space, digits or dots, then ``%``."""
    return key + r":\s*([0-9.]+)%"


def skip_lines(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("message").contains("Skip"))


def extract_metrics(lines: DataFrame) -> DataFrame:
    """Add the four percentages; keep lines where at least one key was found."""
    msg = F.col("message")
    found = None
    out = lines
    for key in METRICS:
        pat = metric_pattern(key)
        out = out.withColumn(key, F.when(msg.rlike(pat), F.regexp_extract(msg, pat, 1).try_cast("double")))
        hit = msg.rlike(pat)
        found = hit if found is None else (found | hit)
    return out.where(found)


def cloud_skips(logs: DataFrame, executions: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per skip line with coverage figures, with the staged scene's time and tile."""
    lines = extract_metrics(skip_lines(logs).select(F.col("id").alias("log_id"), "job_id", "message"))
    jobs = executions.select(F.col("id").alias("job_id"), "src_product_id")
    # Staged rows with one id are copies: dedupe the two source columns, then parse.
    scenes = staged.select(F.col("id").alias("scene_id"), "uri_body").distinct().select(
        "scene_id",
        uri.acquisition_time("uri_body").alias("acquisition_time"),
        uri.tile_name("uri_body").alias("tile_name"),
    )
    joined = lines.join(jobs, "job_id").join(scenes, F.col("src_product_id") == F.col("scene_id"))
    return joined.select("log_id", "job_id", *METRICS, "acquisition_time", "tile_name")


def coverage_tiles(skips: DataFrame) -> DataFrame:
    """Tiles with any coverage row."""
    return skips.select("tile_name").where(F.col("tile_name").isNotNull()).distinct()


def coverage_series(skips: DataFrame, tiles: Iterable[str] = ("all",)) -> DataFrame:
    """The points of the four coverage plots: one row per coverage line and metric."""
    tiles = list(tiles)
    rows = skips if "all" in tiles else skips.where(F.col("tile_name").isin(tiles))
    return rows.unpivot(
        ["log_id", "job_id", "tile_name", "acquisition_time"], list(METRICS), "metric", "pct"
    )


def tile_cloud_stats(skips: DataFrame) -> DataFrame:
    """Per tile: skip lines, jobs, and the mean and greatest cloud percentage."""
    return skips.groupBy("tile_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("job_id").alias("jobs"),
        F.count("cc").alias("cc_lines"),
        F.avg("cc").alias("mean_cc"),
        F.max("cc").alias("max_cc"),
    )


def clear_scene_before(skips: DataFrame, executions: DataFrame, staged: DataFrame) -> DataFrame:
    """For each skip line, the last scene of its tile sensed earlier that a job has finished.

    Scenes and skip lines are reduced to moments of a tile first. Within a day the last scene
    is carried forward from moment to moment; across days only each day's last scene is. So
    a tile with very many scenes spreads over as many tasks as it has days.
    """
    skips = skips.select("log_id", "job_id", "tile_name", "acquisition_time").dropna(subset=["tile_name", "acquisition_time"])
    finished = executions.where("status = 'finished'").select(F.col("src_product_id").alias("id"))
    scenes = staged.select("id", "uri_body").distinct().join(finished, "id", "left_semi")
    scenes = scenes.select(uri.tile_name("uri_body").alias("tile_name"), uri.acquisition_time("uri_body").alias("acquisition_time"), "id")
    asked = skips.select("tile_name", "acquisition_time", F.lit(None).cast("bigint").alias("id"))
    moments = scenes.dropna().unionByName(asked).groupBy("tile_name", "acquisition_time").agg(F.min("id").alias("id"))
    scene = F.when(F.col("id").isNotNull(), F.struct(F.col("acquisition_time").alias("time"), "id"))
    moments = moments.select("tile_name", "acquisition_time", F.to_date("acquisition_time").alias("day"), scene.alias("scene"))

    def last_before(column: str, keys: list[str], order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(earlier)

    days = moments.groupBy("tile_name", "day").agg(F.max("scene").alias("last"))
    days = days.select("tile_name", "day", last_before("last", ["tile_name"], "day").alias("from_days"))
    moments = moments.withColumn("from_day", last_before("scene", ["tile_name", "day"], "acquisition_time"))
    before = moments.join(days, ["tile_name", "day"]).select(
        "tile_name", "acquisition_time", F.coalesce("from_day", "from_days").alias("before")
    )
    return skips.join(before, ["tile_name", "acquisition_time"]).select(
        "log_id",
        "job_id",
        "tile_name",
        "acquisition_time",
        F.col("before.id").alias("before_id"),
        F.col("before.time").alias("before_time"),
        F.timestamp_diff("MICROSECOND", F.col("before.time"), F.col("acquisition_time")).alias("gap_us"),
    )
