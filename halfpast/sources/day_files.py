"""Select CSV files by the date in their name and read their columns by header.

A *day file* is ``<anything>YYYYMMDD.csv``, ``<anything>YYYY-MM-DD.csv`` or ``day=YYYY-MM-DD``. It
is either a single file or, for days too large for one task to write, a folder of part files with
the same header.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, replace, substring_index

from halfpast.frames import (
    collect_bounded,
    has_low_parallelism,
    limit_split_size,
    get_max_partition_bytes,
    union_all,
)
from halfpast.storage import DirectoryEntry, FileSystem

# RFC 4180 quoting. Whitespace is preserved because it is significant in stock ids.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Row limit that keeps each part file small enough for a single task to read.
MAX_PART_ROWS = 1_000_000

# These part files are never split, so compressing them does not reduce parallelism.
# The FILTERED strategy keeps long matches (repeated keys) and skips short ones (numeric data).
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FIVE",
    "zlib.compress.strategy": "FILTERED",
}

# Up to this many splits, reading a part file in one task is faster than pre-scanning and splitting.
_MAX_WHOLE_FILE_SPLITS = 4
_MAX_UNSPLITTABLE_PARTS = 100_000

_DAY_FILE_PATTERN = re.compile(
    r"(?:.*?(\d{8}|\d{4}-\d\d-\d\d)\.csv|day=(\d{4}-\d\d-\d\d))"
)


@dataclass(frozen=True)
class CsvColumn:
    """Maps a CSV header to a DataFrame column name and data type."""

    header: str
    name: str
    type: str
    required: bool = True


@dataclass(frozen=True)
class DayFile:
    """A file or folder and the date in its name. ``parts`` optionally selects specific part files."""

    day: dt.date
    entry: DirectoryEntry
    parts: tuple[str, ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return self.parts or (self.entry.path,)


HeaderGroups = Mapping[tuple[str, ...], Sequence[DayFile]]


def parse_file_date(name: str) -> dt.date | None:
    """Parse the date from a day file name, or return None if the name does not match."""
    match = _DAY_FILE_PATTERN.fullmatch(name)
    return match and dt.date.fromisoformat(match[1] or match[2])


def list_day_files(
    spark: SparkSession, folder: str, days: Container[dt.date]
) -> list[DayFile]:
    """List the day files for ``days`` in name order, without opening them. Raise if none match."""
    day_files = [
        DayFile(day, entry)
        for entry in FileSystem(spark, folder).entries(folder)
        if (day := parse_file_date(entry.name)) and day in days
    ]
    if not day_files:
        raise FileNotFoundError(f"{folder} has no CSV file dated {days}")
    return sorted(day_files, key=lambda file: file.entry.name)


def group_by_header(spark: SparkSession, files: Sequence[DayFile]) -> HeaderGroups:
    """Group day files by header, reading only the first record of each. Empty files are skipped."""
    groups = defaultdict(list)
    file_system = files and FileSystem(spark, files[0].entry.path)
    for file in files:
        paths = file.paths
        if file.entry.is_folder and not file.parts:
            paths = (part.path for part in file_system.entries(file.entry.path))
        if header := next(
            filter(None, (_read_header(file_system, path) for path in paths)), None
        ):
            groups[header].append(file)
    return groups


def _read_header(file_system: FileSystem, path: str) -> tuple[str, ...]:
    with file_system.lines(path) as lines:
        records = csv.reader(line.removeprefix("\N{BYTE ORDER MARK}") for line in lines)
        return tuple(next(filter(None, records), ()))


def find_extra_headers(
    headers: Iterable[Sequence[str]], columns: Sequence[CsvColumn]
) -> list[str]:
    """Return header names not covered by ``columns``, each at its highest count in any header."""
    max_counts = Counter()
    for header in headers:
        max_counts |= Counter(header)
    return list((max_counts - Counter(column.header for column in columns)).elements())


def find_column_indices(
    header: Sequence[str | None], columns: Sequence[CsvColumn]
) -> list[int | None]:
    """Return each column's index in the header, or None for a missing optional column.

    Duplicate header names, such as blank ones, are matched from left to right.
    """
    unmatched, indices = list(header), []
    for column in columns:
        if column.header in unmatched:
            indices.append(unmatched.index(column.header))
            unmatched[indices[-1]] = None
        elif column.required:
            raise ValueError(
                f"no column {column.header!r} in the header {list(header)}"
            )
        else:
            indices.append(None)
    return indices


def positional_schema(
    header: Sequence[str], columns: Sequence[CsvColumn]
) -> tuple[str, list[str]]:
    """Return the DDL schema for a header and the SQL expressions that select ``columns``.

    Spark applies an explicit CSV schema by position, so each header needs its own schema.
    """
    fields = [f"unused_{index} string" for index in range(len(header))]
    select_exprs = []
    for column, index in zip(
        columns, find_column_indices(header, columns), strict=True
    ):
        if index is None:
            select_exprs.append(f"CAST(NULL AS {column.type}) AS {column.name}")
        else:
            fields[index] = f"{column.name} {column.type}"
            select_exprs.append(column.name)
    return ", ".join(fields), select_exprs


def read_by_header(
    spark: SparkSession,
    groups: HeaderGroups,
    columns: Sequence[CsvColumn],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``columns`` from grouped day files, adding each row's source day file as ``file_name``.

    Values that do not parse as the declared type become null. ``options`` are passed to Spark's
    CSV reader. Quoted values may contain line breaks. Single files and large part files are split
    across tasks unless a pre-scan finds such a value; setting ``multiLine`` skips the pre-scan.
    """
    if not groups:
        raise ValueError("all day files in the range are empty")
    dialect = {**CSV_DIALECT, **(options or {})}
    all_files = [file for files in groups.values() for file in files]
    unsplittable = set()
    large_folders = set()
    should_split = None
    if "multiLine" not in dialect:
        single_files = [file.entry for file in all_files if not file.entry.is_folder]
        unsplittable = files_with_line_breaks(spark, single_files, dialect)
        large_folders, should_split = _find_splittable_parts(spark, all_files, dialect)

    paths_by_scan = defaultdict(list)
    for header, files in groups.items():
        for file in files:
            is_folder = file.entry.is_folder
            is_mixed = file in large_folders
            modes = (
                [True, False]
                if is_mixed
                else [is_folder or file.entry.name in unsplittable]
            )
            for multiline in modes:
                paths_by_scan[header, is_folder, is_mixed, multiline] += file.paths
    scans = []
    for (header, is_folder, is_mixed, multiline), paths in paths_by_scan.items():
        schema, select_exprs = positional_schema(header, columns)
        reader = (
            spark.read.schema(schema).option("multiLine", multiline).options(**dialect)
        )
        df = reader.csv(paths)
        if is_mixed:
            df = df.filter(~should_split if multiline else should_split)
        file_name = _path_element(col("_metadata.file_path"), -2 if is_folder else -1)
        scans.append(
            df.withColumn("file_name", file_name).selectExpr(*select_exprs, "file_name")
        )
    return union_all(scans)


def files_with_line_breaks(
    spark: SparkSession,
    files: Sequence[DirectoryEntry],
    dialect: Mapping[str, str] = CSV_DIALECT,
) -> set[str]:
    """Return the names of files that contain multiline records and therefore cannot be split."""
    if not files:
        return set()
    unbalanced_df = spark.read.text([file.path for file in files]).filter(
        _has_unbalanced_quotes(dialect)
    )
    names = collect_bounded(
        unbalanced_df.select("_metadata.file_name").distinct(), len(files), "files"
    )
    return {unquote(name) for (name,) in names}


def _find_splittable_parts(
    spark: SparkSession, files: Sequence[DayFile], dialect: Mapping[str, str]
) -> tuple[set[DayFile], Column]:
    """Return the folders that may contain large part files and a predicate for the parts to split.

    The predicate uses only file metadata, so Spark prunes non-matching files without opening them.
    """
    max_bytes = _MAX_WHOLE_FILE_SPLITS * get_max_partition_bytes(spark)
    file_system = FileSystem(spark, files[0].entry.path)
    folders = (file for file in files if file.entry.is_folder)
    large_folders = {
        file for file in folders if file_system.size(file.entry.path) > max_bytes
    }
    is_large = col("_metadata.file_size") > max_bytes
    path_col = col("_metadata.file_path")
    if not large_folders:
        return large_folders, is_large
    lines_df = spark.read.text(
        [path for file in large_folders for path in file.paths]
    ).filter(is_large)
    unbalanced_df = (
        lines_df.filter(_has_unbalanced_quotes(dialect)).select(path_col).distinct()
    )
    unsplittable = collect_bounded(
        unbalanced_df, _MAX_UNSPLITTABLE_PARTS, "large parts with line breaks"
    )
    return large_folders, is_large & ~path_col.isin([path for (path,) in unsplittable])


def _has_unbalanced_quotes(dialect: Mapping[str, str]) -> Column:
    """Return a predicate for lines with an odd quote count, which indicates a multiline record.

    Each line is checked independently, so a single file can be scanned in parallel.
    """
    quote = dialect.get("quote", '"')
    escape = dialect["escape"]
    line = col("value")
    if escape != quote:
        line = replace(replace(line, lit(escape * 2)), lit(escape + quote))
    n_quotes = length(line) - length(replace(line, lit(quote)))
    return line.contains(quote) & (n_quotes % 2 == 1)


def _path_element(path: Column, negative_index: int) -> Column:
    return substring_index(substring_index(path, "/", negative_index), "/", 1)


def restore_day_files(
    folder: str, *layouts: tuple[DataFrame, Sequence[CsvColumn]], **options: str
) -> None:
    """Write archived rows to a new folder, with one subfolder of part files per ``file_name``.

    Each layout pairs a DataFrame with its output columns. Large archives are not shuffled: each
    task writes its own part files for the rows it reads. ``options`` are passed to Spark's CSV
    writer.
    """
    file_system = FileSystem(layouts[0][0].sparkSession, folder)
    if any(file_system.entries(folder)):
        raise FileExistsError(f"{folder} already holds files")
    for df, columns in layouts:
        selected_df = df.selectExpr("file_name", *[column.name for column in columns])
        if has_low_parallelism(selected_df):
            selected_df = selected_df.hint("rebalance", "file_name")
        renamed_df = selected_df.toDF(
            "file_name", *[column.header for column in columns]
        )
        writer = renamed_df.write.partitionBy("file_name").option(
            "maxRecordsPerFile", MAX_PART_ROWS
        )
        with limit_split_size(df.sparkSession):
            writer.options(**CSV_DIALECT, **options).csv(folder, mode="append")
    for entry in file_system.entries(folder):
        file_system.rename(
            entry.path, f"{folder}/{entry.name.removeprefix('file_name=')}"
        )
