"""Dealing the backlog out to workers so that all finish at about the same time.

Scenes of one tile are expected to take equally long. So the longest-first rule, which gives
each scene to the worker with the least to do, is worked out for tiles with their numbers of
scenes, not for single scenes. The greatest load is at most 4/3 of what any dealing can reach.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitledger.operators.ordering import with_rank_within
from orbitledger.operators.reports import job_durations
from orbitledger.operators.worksets import backlog, scene_columns, staged_bodies


def deal(groups: list[tuple[float, int]], workers: int) -> list[list[int]]:
    """How many members of each group every worker gets.

    ``groups`` holds (time per member, members), longest time first. The result is that of
    giving member after member to the worker with the smallest load.
    """
    loads = [0.0] * workers
    dealt = []
    for size, count in groups:
        taken = [count // workers * (size == 0)] * workers
        if size > 0:
            # All members would fill those workers that are below it up to this level.
            below = sorted(loads)
            while below and (count * size + sum(below)) / len(below) <= below[-1]:
                below.pop()
            level = (count * size + sum(below)) / len(below) if below else 0.0
            taken = [max(0, int((level - load) / size) - 1) for load in loads]
        queue = [(load + n * size, n, worker) for worker, (load, n) in enumerate(zip(loads, taken))]
        heapq.heapify(queue)
        for _ in range(count - sum(taken)):
            load, n, worker = queue[0]
            taken[worker] += 1
            heapq.heapreplace(queue, (load + size, n + 1, worker))
        loads = [load + n * size for load, n in zip(loads, taken)]
        dealt.append(taken)
    return dealt


def run_time_totals(staged: DataFrame, executions: DataFrame, logs: DataFrame) -> DataFrame:
    """``tile_name, runs, total_us``: run times of finished jobs on staged scenes."""
    jobs = executions.where("status = 'finished'").select(F.col("id").alias("job_id"), F.col("src_product_id").alias("id"))
    timed = job_durations(logs).where("elapsed_us IS NOT NULL").select("job_id", "elapsed_us")
    scenes = staged_bodies(staged).select("id", *scene_columns(F.col("uri_body"))[1:2])
    return jobs.join(timed, "job_id").join(scenes, "id").groupBy("tile_name").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("elapsed_us").alias("total_us")
    )


def balanced_batches(staged: DataFrame, executions: DataFrame, logs: DataFrame, workers: int, pattern: str) -> DataFrame:
    """Every backlog scene with its expected run time and the worker (from 1) that gets it.

    A scene is expected to take as long as finished jobs of its tile did on average, or as all
    finished jobs did if its tile has none.
    """
    if workers < 1:
        raise ValueError("at least one worker is needed")
    waiting = backlog(staged, executions, pattern).select("src_product_id", "tile_name")
    counts = waiting.groupBy("tile_name").agg(F.count(F.lit(1)).alias("scenes"))
    # One row per tile name, which a tile grid limits to some ten thousand.
    times = {r.tile_name: (r.total_us, r.runs) for r in run_time_totals(staged, executions, logs).collect()}
    total, runs = (sum(column) for column in zip((0, 0), *times.values()))
    usual = total / runs / 1e6 if runs else 0.0
    tiles = [(times[t][0] / times[t][1] / 1e6 if t in times else usual, n, t) for t, n in counts.collect()]
    tiles.sort(key=lambda tile: (-tile[0], tile[2] or ""))
    rows = []
    for (expected, _, tile), taken in zip(tiles, deal([t[:2] for t in tiles], workers)):
        rows.append((tile, expected, [sum(taken[: n + 1]) for n in range(workers)]))
    plan = staged.sparkSession.createDataFrame(rows, "_tile string, expected_seconds double, ends array<bigint>")
    ranked = with_rank_within(waiting, ["tile_name"], [F.col("src_product_id").asc()], "rank", "bigint")
    found = ranked.join(plan, F.col("tile_name").eqNullSafe(F.col("_tile")))
    worker = F.size(F.filter("ends", lambda end: end < F.col("rank"))) + 1
    return found.select("src_product_id", "tile_name", "expected_seconds", worker.alias("worker"))
