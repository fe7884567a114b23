"""Bucketed joins that run in the write tasks, so that wide rows are shuffled only once.

Plain joins shuffle the rows once per join key, and a partitioned write shuffles them again with all joined columns.
Here rows are shuffled directly to a bucket of their output partition, and each lookup row is replicated once to every
bucket that references it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import create_report_frame

# Target bucket size: roughly the number of rows one task can join and sort in memory.
ROWS_PER_LOT = 250_000


@dataclass(frozen=True)
class Lots:
    """Rows assigned to one of `count` buckets.

    `numbered` holds the rows with their bucket ID in `_lot`. Each lookup rescans it, but reads only the key columns.
    """

    numbered: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition_expr: Column,
        key: str,
        partition_sizes: Iterable[tuple[str, int]] | None = None,
    ) -> Lots:
        """Assign rows to buckets, splitting large partitions by a hash of `key` and packing small ones together.

        `partition_expr` must yield a non-null partition name with bounded cardinality. `partition_sizes` holds
        (name, row count) pairs and is computed if omitted.
        """
        spark = df.sparkSession
        df = df.withColumn("_partition", partition_expr)
        partition_sizes = sorted(
            df.groupBy("_partition").count().collect()
            if partition_sizes is None
            else partition_sizes
        )
        max_shared_rows = min(
            ROWS_PER_LOT,
            sum(size for _, size in partition_sizes)
            / spark.sparkContext.defaultParallelism,
        )
        assignments = []
        current_bucket = 0
        current_size = 0
        for name, size in partition_sizes:
            if current_size and current_size + size > max_shared_rows:
                current_bucket = current_bucket + 1
                current_size = 0
            num_buckets = -(-size // ROWS_PER_LOT)
            assignments.append((name, current_bucket, num_buckets))
            current_bucket = current_bucket + num_buckets - 1
            current_size = current_size + size
        bucket_ranges = create_report_frame(
            spark, assignments, "_partition string, _first int, _lots int"
        )
        bucket_id = F.coalesce(F.col("_first") + F.pmod(F.hash(key), "_lots"), F.lit(0))
        bucketed = df.join(F.broadcast(bucket_ranges), "_partition", "left").withColumn(
            "_lot", bucket_id
        )
        return cls(bucketed.drop(*bucket_ranges.columns), current_bucket + 1)

    def rows(self) -> DataFrame:
        """Return the rows with their `_lot` column, repartitioned to one Spark partition per bucket."""
        return self._dealt(self.numbered)

    def lookup(
        self, bucketed_df: DataFrame, lookup_df: DataFrame, key: str
    ) -> DataFrame:
        """Left-join `bucketed_df`, without reshuffling it, to a `lookup_df` that has few rows per key.

        Each lookup row is replicated at most once per bucket, regardless of key skew.
        """
        buckets_by_key = self.numbered.groupBy(key).agg(
            F.collect_set("_lot").alias("_lot")
        )
        replicated_lookup = self._dealt(
            lookup_df.join(buckets_by_key, key).withColumn("_lot", F.explode("_lot"))
        )
        return bucketed_df.join(
            replicated_lookup.hint("shuffle_hash"), ["_lot", key], "left"
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, "_lot")
