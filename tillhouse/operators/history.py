"""SCD Type 2 history: one row per version of a key, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

Each run supplies a full extract with one row per key. A key with no open version gets a new one, a change
closes the open version and opens the next, and a key missing from the extract has its version closed.
`recorded_at` is the time of the run that opened a version. A key gains at most one version per run, which bounds
the size of every per-key window and array in this module.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import row_hash, null_to_false, alias_columns
from tillhouse.functions.times import timestamp_lit
from tillhouse.operators.frames import collect_distinct_values, union_all
from tillhouse.operators.joins import lookup


@dataclass(frozen=True)
class CheckStrategy:
    """Detect changes by comparing tracked columns. New versions start at the run time."""

    columns: Sequence[str]
    backdates = False

    def signal(self) -> Column:
        return F.struct(*self.columns)

    def short_signal(self) -> Column:
        return F.struct(*row_hash(self.columns))

    def has_changed(
        self, new_value: Column, old_value: Column, open_valid_from: Column
    ) -> Column:
        return ~new_value.eqNullSafe(old_value)

    def change_time(self, new_value: Column, run_time: Column) -> Column:
        return run_time


@dataclass(frozen=True)
class TimestampStrategy:
    """Detect changes by an update timestamp later than the open version's `valid_from`. New versions start at that timestamp."""

    column: str
    backdates = True

    def signal(self) -> Column:
        return F.col(self.column)

    def short_signal(self) -> Column:
        return self.signal()

    def has_changed(
        self, new_value: Column, old_value: Column, open_valid_from: Column
    ) -> Column:
        return null_to_false(new_value > open_valid_from)

    def change_time(self, new_value: Column, run_time: Column) -> Column:
        return new_value


ChangeStrategy = CheckStrategy | TimestampStrategy


def build_initial_versions(
    extract: DataFrame, key: str, strategy: ChangeStrategy, run_time: datetime
) -> DataFrame:
    """Build the initial history from the first extract."""
    run_ts = timestamp_lit(run_time)
    valid_from = _new_version_valid_from(
        strategy, strategy.signal(), run_ts, is_returning=F.lit(False)
    )
    versions = extract.withColumns(
        {"valid_from": valid_from, "valid_to": _null_timestamp(), "recorded_at": run_ts}
    )
    return _with_scd_id(versions, key, extract.columns)


def merge_versions(
    open_versions: DataFrame,
    closed_versions: DataFrame,
    extract: DataFrame,
    key: str,
    strategy: ChangeStrategy,
    run_time: datetime,
) -> DataFrame:
    """Merge an extract and return the rows that replace `open_versions`: unchanged, newly closed and new versions."""
    run_ts = timestamp_lit(run_time)
    row_struct = F.struct(*extract.columns)
    existing = open_versions.select(
        key,
        "valid_from",
        "recorded_at",
        *alias_columns(_old=row_struct, _old_signal=strategy.signal()),
    )
    joined = existing.join(
        extract.select(key, *alias_columns(_new=row_struct, _signal=strategy.signal())),
        key,
        "full",
    )
    is_returning = F.lit(False)
    if strategy.backdates:
        joined = joined.join(
            closed_versions.select(key).distinct().withColumn("_seen", F.lit(True)),
            key,
            "left",
        )
        is_returning = F.col("_seen")

    tracked_value = F.col("_signal")
    was_open = F.col("_old").isNotNull()
    in_extract = F.col("_new").isNotNull()
    is_changed = (
        was_open
        & in_extract
        & strategy.has_changed(tracked_value, F.col("_old_signal"), F.col("valid_from"))
    )
    changed_at = F.when(is_changed, strategy.change_time(tracked_value, run_ts))
    old_version = alias_columns(
        _row="_old",
        valid_from="valid_from",
        valid_to=changed_at.when(~in_extract, run_ts),
        recorded_at="recorded_at",
    )
    new_valid_from = changed_at.when(
        ~was_open,
        _new_version_valid_from(strategy, tracked_value, run_ts, is_returning),
    )
    new_version = alias_columns(
        _row="_new",
        valid_from=new_valid_from,
        valid_to=_null_timestamp(),
        recorded_at=run_ts,
    )
    versions = joined.select(
        F.inline(F.array(F.struct(*old_version), F.struct(*new_version)))
    )
    versions = versions.dropna(subset=["valid_from"]).select(
        "_row.*", "valid_from", "valid_to", "recorded_at"
    )
    return _with_scd_id(versions, key, extract.columns)


def find_changed_keys(
    open_versions: DataFrame, extract: DataFrame, key: str, strategy: ChangeStrategy
) -> DataFrame:
    """Return the keys that an extract inserts, updates or deletes. Only keys, hashes and timestamps are shuffled."""
    existing = open_versions.select(
        key, "valid_from", strategy.short_signal().alias("_old")
    )
    combined = union_all(
        [existing, extract.select(key, strategy.short_signal().alias("_new"))]
    )
    is_one_to_one = (F.count("*") == 2) & (F.count("valid_from") == 1)
    is_unchanged = is_one_to_one & ~strategy.has_changed(
        F.max("_new"), F.max("_old"), F.max("valid_from")
    )
    return (
        combined.groupBy(key)
        .agg(is_unchanged.alias("_is_same"))
        .where("NOT _is_same")
        .select(key)
    )


def roll_back_run(history: DataFrame, key: str, run_time: datetime) -> DataFrame:
    """Return the history as it was before the run at `run_time`, which must be the latest run."""
    run_ts = timestamp_lit(run_time)
    key_window = Window.partitionBy(key)
    is_before_run = F.col("recorded_at") < run_ts
    was_latest = F.col("recorded_at") == F.max(
        F.when(is_before_run, F.col("recorded_at"))
    ).over(key_window)
    next_valid_from = F.max(F.when(~is_before_run, F.col("valid_from"))).over(
        key_window
    )
    closed_by_run = was_latest & null_to_false(
        F.col("valid_to").isin(run_ts, next_valid_from)
    )
    return history.withColumn(
        "valid_to", F.when(~closed_by_run, F.col("valid_to"))
    ).where(is_before_run)


def replay_extracts(
    extracts: DataFrame,
    key: str,
    strategy: ChangeStrategy,
    run_time_column: str = "extracted_at",
) -> DataFrame:
    """Build the full history from a series of extracts, using one shuffle instead of one merge per run."""
    columns = [name for name in extracts.columns if name != run_time_column]
    run_times_csv = ",".join(
        run_time.isoformat()
        for run_time in collect_distinct_values(extracts, run_time_column)
    )
    run_times = F.split(F.lit(run_times_csv), ",").try_cast("array<timestamp_ntz>")
    run_ts = F.col(run_time_column)
    run_number = F.col("_run")
    tracked_value = F.col("_signal")
    numbered = extracts.withColumns(
        {
            "_run": F.array_position(run_times, run_ts).cast("int"),
            "_signal": strategy.signal(),
        }
    )

    # Gaps and islands: `_stay` identifies an island of consecutive runs that all contain the key.
    key_window = Window.partitionBy(key).orderBy("_run")
    runs_since_previous = run_number - F.lag(run_number).over(key_window)
    runs_until_next = F.lead(run_number).over(key_window) - run_number
    is_island_start = ~null_to_false(runs_since_previous == 1)
    islands = numbered.withColumns(
        {
            "_arrives": is_island_start,
            "_stay": run_number - F.row_number().over(key_window),
            "_gone_at": F.when(
                ~null_to_false(runs_until_next == 1), F.get(run_times, run_number)
            ),
            "valid_from": F.when(
                is_island_start,
                _new_version_valid_from(
                    strategy, tracked_value, run_ts, runs_since_previous > 1
                ),
            ).otherwise(strategy.change_time(tracked_value, run_ts)),
        }
    )

    island_window = Window.partitionBy(key, "_stay").orderBy("_run")
    open_valid_from = F.max("valid_from").over(
        island_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_island_window = island_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = islands.withColumns(
        {
            "_opens": F.col("_arrives")
            | strategy.has_changed(
                tracked_value, F.lag(tracked_value).over(island_window), open_valid_from
            ),
            "_gone_at": F.max("_gone_at").over(full_island_window),
        }
    )
    valid_to = F.coalesce(F.lead("valid_from").over(island_window), "_gone_at")
    return _with_scd_id(
        flagged.where("_opens").withColumns(
            {"valid_to": valid_to, "recorded_at": run_ts}
        ),
        key,
        columns,
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Return the open versions, whose `valid_to` is null."""
    return history.where(F.col("valid_to").isNull())


def join_version_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add the validity range and `columns` of the version valid at each row's `time_column`, or nulls if none matches.

    If versions overlap, the most recently recorded one is used, so this point-in-time join never duplicates rows.
    """
    version_columns = ["valid_from", "valid_to", *columns]
    versions = history.groupBy(key).agg(
        F.collect_list(F.struct("recorded_at", *version_columns)).alias("_versions")
    )
    as_of = F.col(time_column)
    valid_versions = F.filter(
        "_versions",
        lambda version: (version.valid_from <= as_of)
        & ~null_to_false(version.valid_to <= as_of),
    )
    joined = lookup(df, versions, key).withColumn(
        "_version", F.array_max(valid_versions)
    )
    return joined.select(*df.columns, *(f"_version.{name}" for name in version_columns))


def _new_version_valid_from(
    strategy: ChangeStrategy,
    tracked_value: Column,
    run_time: Column,
    is_returning: Column,
) -> Column:
    """Return `valid_from` for a key with no open version.

    A key that reappears after deletion uses the run time, since its old update timestamp would overlap earlier versions.
    """
    return F.when(is_returning, run_time).otherwise(
        F.coalesce(strategy.change_time(tracked_value, run_time), run_time)
    )


def _with_scd_id(versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    scd_id = F.md5(
        F.concat_ws("|", F.col(key).cast("string"), F.col("recorded_at").cast("string"))
    )
    return versions.select(
        scd_id.alias("scd_id"), *columns, "valid_from", "valid_to", "recorded_at"
    )


def _null_timestamp() -> Column:
    return F.lit(None).cast("timestamp_ntz")
