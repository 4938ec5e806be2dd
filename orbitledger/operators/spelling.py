"""Finding the indexed scenes that a mistyped scene name may stand for.

An indexed name is cut into four parts. Two edits leave at least two of them as they were, at
the place where they stood or, behind an edit, one character beside it. So names are looked up by
the six pairs of parts, an equi-join on a few keys a name, instead of comparing every name
with every other. Pairs that share a key but differ in too many neighbouring characters are dropped
within the join, so that groups of similar names do not fill the disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitledger.functions import uri
from orbitledger.sources.tables import write_snapshot

MOST_EDITS = 2


# One edit changes at most two pairs of neighbouring characters into two others.
MOST_CHANGED_PAIRS = 4 * MOST_EDITS


def _part(size: Column) -> Column:
    """Length of the parts of a name of ``size`` characters; the third part takes what is left over.

    It changes at few lengths, so most requests have to try only one.
    """
    return F.when(size >= 16, F.floor(size / 8) * 2).otherwise(F.floor(size / 4)).cast("int")


def _keys(name: Column, part: Column, shifts: range) -> Column:
    """Keys of every two parts of a name; parts between two edits are taken at all ``shifts``."""

    def text(start: Column, parts: int = 1) -> Column:
        return F.substring(name, start + 1, part * parts)

    first, last = text(F.lit(0)), F.right(name, part)
    pairs = [("12", text(F.lit(0), 2)), ("34", F.right(name, part * 2)), ("14", F.concat(first, last))]
    for shift in shifts:
        pairs.append(("13", F.concat(first, text(part * 2 + shift))))
        pairs.append(("24", F.concat(text(part + shift), last)))
        pairs.append(("23", text(part + shift, 2)))
    return F.array(*[F.xxhash64(F.lit(which), part, pair) for which, pair in pairs])


def _fixed_keys(name: Column) -> Column:
    """Keys of an indexed name."""
    return F.array_distinct(_keys(name, _part(F.length(name)), range(1)))


def _possible_keys(name: Column) -> Column:
    """Keys that a requested name shares with an indexed one if at most two edits lie between them."""
    sizes = F.array(*[F.greatest(F.length(name) + n, F.lit(0)) for n in range(-MOST_EDITS, MOST_EDITS + 1)])
    parts = F.array_distinct(F.transform(sizes, _part))
    return F.array_distinct(F.flatten(F.transform(parts, lambda part: _keys(name, part, range(-1, 2)))))


def _neighbours(name: str) -> Column:
    """64 bits that tell which pairs of neighbouring characters occur an odd number of times."""
    bit = f"shiftleft(1L, pmod(hash(substring({name}, at, 2)), 64))"
    return F.expr(f"aggregate(sequence(1, greatest(length({name}) - 1, 1)), 0L, (bits, at) -> bits ^ {bit})")


def misspelt_scene_names(locations: DataFrame, names: DataFrame) -> DataFrame:
    """Every pair of a requested ``name`` and an indexed ``scene_name`` at most two edits apart.

    An edit inserts, removes or replaces one character. ``id`` is the lowest index id of the
    scene. Repeated and null names change nothing; names without a match give no row.
    """
    # Only numbers are dealt out; the names come back for pairs that share a key. Even a short
    # list of names is spread over all tasks first.
    tasks = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.monotonically_increasing_id()
    indexed = locations.select(uri.scene_name("uri_body").alias("scene_name"), "id").where(F.col("scene_name").isNotNull())
    indexed = indexed.repartition(tasks, "scene_name").groupBy("scene_name").agg(F.min("id").alias("id"))
    indexed = write_snapshot(indexed.select("*", number.alias("scene"), _neighbours("scene_name").alias("bits")), "scene_names")
    wanted = names.select(F.col("name").cast("string")).where(F.col("name").isNotNull()).repartition(tasks, "name").distinct()
    wanted = write_snapshot(wanted.select("*", number.alias("request"), _neighbours("name").alias("asked_bits")), "requested_names")

    left = indexed.select("scene", "bits", F.explode(_fixed_keys(F.col("scene_name"))).alias("key"))
    right = wanted.select("request", "asked_bits", F.explode(_possible_keys(F.col("name"))).alias("key"))
    alike = F.bit_count(F.col("bits").bitwiseXOR(F.col("asked_bits"))) <= MOST_CHANGED_PAIRS
    pairs = left.join(right, (left["key"] == right["key"]) & alike).select("scene", "request").distinct()
    found = pairs.join(indexed, "scene").join(wanted, "request")
    found = found.withColumn("edits", F.levenshtein("name", "scene_name", MOST_EDITS)).where("edits >= 0")
    return found.select("name", "scene_name", "edits", "id")
