"""Recurring message patterns of the job log.

A word that many lines have in common belongs to the pattern; anything else (names, numbers,
paths) is a place that varies. Which words are common is counted over the whole log, so the
patterns do not depend on how the log is split or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE = "<*>"
_VARIES = "\x01"


def message_words(message: Column) -> Column:
    """The words of a message: runs of anything but blanks, tabs, line feeds and carriage returns."""
    return F.filter(F.split(F.coalesce(message, F.lit("")), r"[ \t\n\r]+"), lambda word: word != "")


def common_words(logs: DataFrame, one_in: int) -> list[str]:
    """Words without digits that at least one in ``one_in`` log lines contain.

    There are at most ``one_in`` times as many as a line has words on average.
    """
    words = F.array_distinct(F.filter(message_words(F.col("message")), lambda word: ~word.rlike("[0-9]")))
    counts = logs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
    common = counts.where(F.col("lines") * one_in >= F.lit(logs.count()))
    return sorted(r.word for r in common.select("word").collect())


def log_templates(logs: DataFrame, one_in: int) -> DataFrame:
    """Lines, jobs and time range of every message template.

    A template is the message's words joined by blanks, with each unbroken run of uncommon
    words replaced by ``<*>``.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    common = common_words(logs, one_in)
    marked = F.transform(message_words(F.col("message")), lambda word: F.when(word.isin(common), word).otherwise(_VARIES))
    template = F.regexp_replace(F.array_join(marked, " "), f"{_VARIES}( {_VARIES})*", PLACE)
    # Lines of one job and template are counted together first, so a template that a third of
    # the log shares does not bring its lines to one task.
    by_job = logs.select(template.alias("template"), "job_id", "ts").groupBy("template", "job_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return by_job.groupBy("template").agg(
        F.sum("lines").alias("lines"),
        F.count("job_id").alias("jobs"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
