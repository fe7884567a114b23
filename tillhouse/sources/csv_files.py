"""Read CSV exports (RFC 4180) into the declared schemas.

Column order and the set of columns vary between files, and a load must report why each invalid record was rejected.
Spark's CSV reader matches columns by position and doesn't distinguish between error types, so each line is paired
with its file's header, forming a *record*, and is then split and cast using column expressions.

Records have the columns table_name, file_name, header_line and record_line.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from fnmatch import fnmatchcase
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.casts import parse_field
from tillhouse.functions.columns import null_to_false, alias_columns, sql_text
from tillhouse.functions.times import timestamp_lit
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.session import create_empty_frame, materialize
from tillhouse.sources.registry import SOURCE_TABLES, SourceTable, get_source_table
from tillhouse.storage.files import Files

logger = logging.getLogger(__name__)

# Maps alternative header names to canonical column names.
HEADER_ALIASES = {"num_of_items": "num_of_item"}

# Maps alternative file names to canonical table names.
FILE_ALIASES = {"users": "shop_users", "orders": "shop_orders", "events": "web_events"}

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"

# Possessive quantifiers prevent backtracking, which keeps matching linear in line length and avoids stack overflows.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# A control character sequence that doesn't occur in real text, so that each line is read as a single field.
_UNUSED_DELIMITER = "\x1c\x1d\x1e\x1f"
_CSV_FILENAME_PATTERN = re.compile(
    r"(.*)\.csv(\.(bz2|deflate|gz|lz4|snappy|zst))?", re.IGNORECASE
)
_RECORD_SCHEMA = "table_name string, file_name string, header_line string, record_line string, split long, place long"

# Broadcast the headers for up to this many files, to avoid shuffling the records in the header join.
_MAX_BROADCAST_FILES = 100_000


@dataclass(frozen=True)
class CsvExports:
    """A folder of CSV exports, each a single file or a folder of part files, optionally compressed.

    An export is assigned to the table whose glob in `patterns` matches its name. A table without a pattern matches
    CSV files that contain its name delimited by dots or dashes, such as `users-2.csv` or `shop.users.csv.gz`.
    Large files are read in splits. With `multi_line`, quoted fields may contain line breaks, but files aren't split.
    """

    spark: SparkSession
    folder: str
    patterns: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool = False

    def paths(self) -> dict[str, list[str]]:
        """Return the export paths by table. Raise if the folder is missing, and warn about unmatched exports."""
        fs = Files(self.spark, self.folder)
        paths_by_table = {}
        if not fs.exists(self.folder) or fs.is_file(self.folder):
            raise FileNotFoundError(f"There is no folder of exports at {self.folder}.")
        for name in (
            name for name in fs.names(self.folder) if not name.startswith(("_", "."))
        ):
            if table_name := self._table_of(name):
                paths_by_table.setdefault(table_name, []).append(
                    f"{self.folder}/{name}"
                )
            else:
                logger.warning(
                    "%s in %s belongs to no table and is left out", name, self.folder
                )
        return paths_by_table

    def records(self, tables: Collection[str] = tuple(SOURCE_TABLES)) -> DataFrame:
        """Read the records of the given tables, skipping blank lines. Only the file headers are materialized."""
        exports = {
            name: paths for name, paths in self.paths().items() if name in tables
        }
        if not exports:
            return create_empty_frame(self.spark, _RECORD_SCHEMA)
        first_splits = self._lines(
            list(chain.from_iterable(exports.values())), header=False
        ).where("split = 0")
        header = F.ltrim(
            F.min_by("record_line", "place"), F.lit("\N{BYTE ORDER MARK}")
        ).alias("header_line")
        headers = materialize(first_splits.groupBy("file_name").agg(header))
        if headers.count() <= _MAX_BROADCAST_FILES:
            headers = F.broadcast(headers)
        line_dfs = (
            self._lines(exports[name], header=True).withColumn(
                "table_name", F.lit(name)
            )
            for name in exports
        )
        return lookup(union_all(line_dfs), headers, "file_name")

    def _table_of(self, file_name: str) -> str | None:
        for table_name, pattern in self.patterns.items():
            if fnmatchcase(file_name, pattern):
                return get_source_table(table_name).name
        tokens = (
            re.split(r"[-.]", match[1])
            if (match := _CSV_FILENAME_PATTERN.fullmatch(file_name))
            else []
        )
        candidates = (FILE_ALIASES.get(token, token) for token in reversed(tokens))
        return next(
            (
                name
                for name in candidates
                if name in SOURCE_TABLES and name not in self.patterns
            ),
            None,
        )

    def _lines(self, paths: list[str], header: bool) -> DataFrame:
        """Read the raw text of each record as delimited by Spark's CSV reader, skipping the header if `header` is set.

        The schema has a single data field, so multi-field records are returned unparsed in the corrupt record column.
        """
        reader = self.spark.read.schema("only_field string, unparsed string").option(
            "recursiveFileLookup", True
        )
        if self.multi_line:
            df = reader.csv(
                paths,
                header=header,
                columnNameOfCorruptRecord="unparsed",
                multiLine=True,
                escape='"',
            )
            raw_text = F.expr(
                """coalesce(unparsed, '"' || replace(only_field, '"', '""') || '"', '""')"""
            )
        else:
            df = reader.csv(
                paths,
                header=header,
                columnNameOfCorruptRecord="unparsed",
                sep=_UNUSED_DELIMITER,
                quote="",
            )
            raw_text = F.coalesce("unparsed", "only_field")
        metadata_columns = alias_columns(
            file_name="_metadata.file_path", split="_metadata.file_block_start"
        )
        return df.select(
            *metadata_columns,
            *alias_columns(record_line=raw_text, place=F.monotonically_increasing_id()),
        )


def numbered(records: DataFrame) -> DataFrame:
    """Assign a sequential, 1-based `record_id` to `CsvExports` records, ordered by file name and line."""
    # `place` depends on how splits are packed into tasks, so materialize it before it is read twice.
    records = materialize(records)
    splits = records.groupBy("file_name", "split").agg(
        *alias_columns(first_place=F.min("place"), records=F.count("*"))
    )
    preceding_count = F.sum("records").over(
        Window.orderBy("file_name", "split")
    ) - F.col("records")
    offsets = materialize(
        splits.select(
            "file_name",
            "split",
            (preceding_count + 1 - F.col("first_place")).alias("shift"),
        )
    )
    record_id = (F.col("place") + F.col("shift")).alias("record_id")
    joined_df = lookup(records, offsets, ["file_name", "split"])
    return joined_df.select(
        record_id, "table_name", "file_name", "header_line", "record_line"
    )


def parse_records(
    records: DataFrame,
    table: SourceTable,
    run_time: datetime,
    renames: Mapping[str, str] = HEADER_ALIASES,
) -> DataFrame:
    """Parse one table's records, adding a typed `row`, the first validation error (`fault`) and the `faulty_column`.

    Empty, missing and unparseable fields are null in `row`. If the header has no `updated_at`, it is backfilled
    from `created_at`, or from `run_time` if the table has no such column.
    """
    table_records = records.where(F.col("table_name") == table.name)
    split_df = table_records.selectExpr(
        "*",
        f"{_unquoted_header_expr()} AS _names",
        f"{_split_fields_expr('record_line')} AS _fields",
    )
    positions = {name: _header_position_expr(name, renames) for name in table.columns}
    ordered_fields = f"transform(array({', '.join(positions.values())}), place -> nullif(get(_fields, place - 1), ''))"
    raw_values = {name: f"_texts[{index}]" for index, name in enumerate(table.columns)}

    values = {
        name: parse_field(F.expr(raw_values[name]), data_type)
        for name, data_type in table.types.items()
    }
    if "updated_at" in values:
        backfill = (
            values["created_at"] if "created_at" in values else timestamp_lit(run_time)
        )
        values["updated_at"] = F.when(
            F.expr(positions["updated_at"]) == 0, backfill
        ).otherwise(values["updated_at"])
    typed_df = split_df.withColumn("_texts", F.expr(ordered_fields)).withColumn(
        "row", F.struct(*alias_columns(**values))
    )

    invalid_column = F.coalesce(
        *(
            F.expr(
                f"if({raw_values[name]} IS NOT NULL AND row.{name} IS NULL, '{name}', NULL)"
            )
            for name, data_type in table.types.items()
            if data_type != "string"
        )
    )
    is_well_formed = null_to_false(
        F.array_size("_fields") == F.array_size(F.split("_names", ","))
    )
    error_type = (
        F.when(~is_well_formed, MALFORMED)
        .when(invalid_column.isNotNull(), BAD_VALUE)
        .when(F.col(f"row.{table.key}").isNull(), NULL_KEY)
    )
    validated_df = typed_df.select(
        *records.columns,
        "row",
        *alias_columns(
            fault=error_type, faulty_column=F.when(is_well_formed, invalid_column)
        ),
    )
    # A single-row generator blocks predicate pushdown, which would repeat the parsing in every downstream filter.
    return validated_df.select(
        *records.columns, F.inline(F.array(F.struct("row", "fault", "faulty_column")))
    )


def _split_fields_expr(line: str) -> str:
    """Return SQL that splits a line into unquoted fields, or yields null if its quoting is invalid."""
    line_regex, field_regex = map(
        sql_text,
        (
            rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z",
            f"({_FIELD_PATTERN}),",
        ),
    )
    return f"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE {line_regex} THEN transform(
                regexp_extract_all({line} || ',', {field_regex}, 1),
                field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)
            )
        END"""


def _unquoted_header_expr() -> str:
    """Return SQL for the unquoted header, with embedded commas replaced so that commas only separate names."""
    names = f"transform({_split_fields_expr('header_line')}, name -> replace(name, ',', ' '))"
    return f"""if(contains(header_line, '"'), array_join({names}, ','), header_line)"""


def _header_position_expr(name: str, renames: Mapping[str, str]) -> str:
    """Return SQL for a column's 1-based header position, or 0 if absent. The canonical name takes precedence over aliases."""
    candidates = [name, *(old for old, new in renames.items() if new == name)]
    *preferred, last = (
        f"find_in_set({sql_text(candidate.replace(',', ' '))}, _names)"
        for candidate in candidates
    )
    return f"coalesce({', '.join([*(f'nullifzero({position})' for position in preferred), last])})"
