"""Reading and writing campaign tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of part files). Tables are always read with their declared schema, so column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitledger import schemas
from orbitledger.sources.storage import fresh_location


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one campaign table from a table folder with its declared schema."""
    if name not in schemas.TABLES:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, location: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it.

    Reading back cuts the lineage: later steps see exactly the rows written, even if
    executors are lost and tasks rerun.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_snapshot(df: DataFrame, kind: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next snapshot of a table under a fresh folder."""
    return write_table(df, fresh_location(df.sparkSession, kind), sort_within)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    lower_id: int,
    upper_id: int,
    partitions: int,
    properties: dict[str, str] | None = None,
    db_table: str | None = None,
    partition_column: str = "id",
) -> DataFrame:
    """Load a campaign table from a live database, in ``partitions`` parallel ranges.

    Each task reads one range of ``partition_column`` (a numeric column such as the
    ledger's or the index's ``id``), so a large table is not pulled through a single
    connection. The declared schema's column types are applied to the result.
    """
    if name not in schemas.TABLES:
        raise KeyError(f"unknown table {name!r}")
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    raw = spark.read.jdbc(
        url,
        db_table or name,
        column=partition_column,
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=partitions,
        properties=properties or {},
    )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields])
