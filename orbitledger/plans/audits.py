"""Ready-made audits of the catalog and of the stored preview images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitledger.operators import audits
from orbitledger.plans.common import Tables


def catalog_audit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """References to records that do not exist, as purges and broken loads leave behind."""
    t = Tables(spark, tables_dir, state_dir)
    names = {*audits.REFERENCES, *(table for columns in audits.REFERENCES.values() for table, _ in columns)}
    return audits.missing_references({name: t.read(name) for name in sorted(names)})


def _missing_sql(owner: str, table: str, column: str) -> str:
    value = f"unnest(list_distinct({column}))" if column.endswith("_refs") else column
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(v AS VARCHAR) AS missing_id, count(*) AS row_count
FROM (SELECT {value} AS v FROM {table}) h
WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {owner} o WHERE o.id = h.v) GROUP BY v"""


CATALOG_AUDIT_SQL = " UNION ALL ".join(
    _missing_sql(owner, table, column) for owner, columns in audits.REFERENCES.items() for table, column in columns
)


def preview_audit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Preview images to make anew, to delete and to repair."""
    t = Tables(spark, tables_dir, state_dir)
    return audits.preview_problems(t.preview_images, t.executions, t.scene_locations)


PREVIEW_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT dst_path || '/overview.jpg' AS path FROM executions WHERE dst_path <> ''),
s AS (SELECT 's3:' || replace(split_part(uri_body, '.COG', 1), '-cog-01', '') AS safe
      FROM scene_locations WHERE strpos(uri_body, 'MSIL2A_') > 0),
k AS (SELECT safe || '/' || replace(string_split(safe, '/')[-1], '.SAFE', '') || '-ql.jpg' AS path FROM s),
i AS (SELECT path, octet_length(content) AS size, hex(content) AS h FROM preview_images WHERE path IS NOT NULL)
SELECT path, 'missing' AS problem, CAST(NULL AS BIGINT) AS size FROM o WHERE path NOT IN (SELECT path FROM i)
UNION ALL
SELECT path, 'unused', max(size) FROM i
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.path = i.path) AND NOT EXISTS (SELECT 1 FROM k WHERE k.path = i.path) GROUP BY path
UNION ALL
SELECT path, 'damaged', max(size) FROM i
WHERE NOT coalesce(starts_with(h, 'FFD8') AND ends_with(h, 'FFD9'), false) GROUP BY path
"""
