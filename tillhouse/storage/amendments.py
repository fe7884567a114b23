"""Merge-on-read amendments: rows stored alongside a table that replace its rows with the same key.

Each change batch updates a few old rows spread across a table, so rewriting the affected partitions would mean
rewriting the whole table. Instead, each batch is appended as a numbered amendment, and readers filter out rows that a
later amendment supersedes. A key with no remaining rows is written as a tombstone (`_is_removal`). Scheduled jobs
compact the amendments into the table, so the merge cost is paid once on write rather than on every read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup

_IS_CURRENT_CONDITION = "_latest IS NULL OR _amendment = _latest"


def amendment_schema(table_schema: StructType) -> StructType:
    """Return the table schema extended with the amendment metadata columns."""
    return (
        StructType(list(table_schema))
        .add("_amendment", "long")
        .add("_is_removal", "boolean")
    )


def build_amendment(
    amendment_number: int, upserts: DataFrame, removed_keys: DataFrame | None
) -> DataFrame:
    """Combine a batch's upserts and tombstones into a numbered amendment."""
    entries = [upserts.withColumn("_is_removal", F.lit(False))]
    if removed_keys is not None:
        entries.append(removed_keys.withColumn("_is_removal", F.lit(True)))
    return union_all(entries).withColumn(
        "_amendment", F.lit(amendment_number).cast("bigint")
    )


def extract_data_rows(entries: DataFrame) -> DataFrame:
    """Drop tombstones and metadata columns from amendment entries."""
    return entries.where("NOT _is_removal").drop("_amendment", "_is_removal")


def filter_superseded(
    entries: DataFrame, amendments: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Drop entries whose key appears in a later amendment. As in SQL, null keys never match."""
    latest = amendments.groupBy(*key_columns).agg(F.max("_amendment").alias("_latest"))
    return (
        lookup(entries, latest, key_columns)
        .where(_IS_CURRENT_CONDITION)
        .drop("_latest")
    )


def apply_amendments(
    base_df: DataFrame, amendments: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return a table's rows with all amendments applied."""
    entries = union_all([base_df, amendments.where("NOT _is_removal")])
    return filter_superseded(entries, amendments, key_columns).drop(
        "_amendment", "_is_removal"
    )


def apply_amendments_sql(
    base_relation: str, amendments_relation: str, key_columns: Sequence[str]
) -> str:
    """Return the equivalent of `apply_amendments` as a subquery over two SQL relations, for use in views."""
    quoted_keys = ", ".join(f"`{name}`" for name in key_columns)
    join_condition = " AND ".join(
        f"entry.`{name}` = latest.`{name}`" for name in key_columns
    )
    return f"""(
        SELECT entry.* EXCEPT (_amendment, _is_removal)
        FROM (SELECT * FROM {amendments_relation} WHERE NOT _is_removal UNION ALL SELECT *, NULL, NULL FROM {base_relation}) entry
        LEFT JOIN (SELECT {quoted_keys}, max(_amendment) AS _latest FROM {amendments_relation} GROUP BY ALL) latest ON {join_condition}
        WHERE {_IS_CURRENT_CONDITION})"""
