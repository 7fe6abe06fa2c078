"""Lossless reading and writing of CSV files with headers."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.text import blank_to_null
from promolens.operators.reshape import union_by_name
from promolens.session import run_concurrently
from promolens.sources.csv_lines import LENIENT_FIELD, split_fields
from promolens.sources.files import first_line

# CSV with a header row, quotes escaped by doubling, and leading and trailing whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# On read, allow multiline values and validate each file's header.
CSV_READ_OPTIONS = CSV_DIALECT | {"multiLine": True, "enforceSchema": False}


class HeaderError(ValueError):
    """Raised when headers are missing or inconsistent, or omit or repeat a declared column."""


def require_columns(
    path: str, actual_columns: Sequence[str], columns: Sequence[str]
) -> None:
    """Raise :class:`HeaderError` for ``path`` unless each of ``columns`` is in ``actual_columns`` exactly once."""
    if invalid_columns := [
        column for column in columns if actual_columns.count(column) != 1
    ]:
        raise HeaderError(
            f"{path} must name each of these columns once: {', '.join(invalid_columns)}"
        )


def write_csv(
    df: DataFrame, path: str, append: bool = False, rows_per_file: int = 250_000
) -> None:
    """Write ``df`` to the new directory ``path``, or ``append`` to it, in the :func:`read_csv` dialect.

    Multiline CSV files are not splittable, so each file is capped at ``rows_per_file`` rows.
    """
    writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=rows_per_file)
    writer.csv(path, "append" if append else "error", lineSep="\r\n")


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    mixed_headers: bool = False,
    spans_lines: bool = True,
) -> DataFrame:
    """Read a CSV file or directory as strings, resolving ``columns`` by header name.

    Extra columns are ignored and empty fields become null. The read fails if headers differ between
    files, unless ``mixed_headers`` is set. Both LF and CRLF line endings are supported.

    Multiline files are not splittable, so each is read by a single task. If the header ends with LF,
    a trailing CR in the last column is treated as part of the line ending, even inside quotes. If
    the header ends with CRLF, the rows must too.

    Set ``spans_lines=False`` to read files of any size in parallel splits. In that mode, an unclosed
    quote fails the read and repeated header lines are skipped.
    """
    files_by_header = _group_files_by_header(spark, path)
    layouts = {tuple(_parse_header(header)) for header in files_by_header}
    if not layouts or (len(layouts) > 1 and not mixed_headers):
        raise HeaderError(
            f"The files of {path} must have one CSV header, but have {len(layouts)}"
        )
    for header, paths in files_by_header.items():
        require_columns(paths[0], _parse_header(header), columns)
    read_files = _read_whole_files if spans_lines else _read_lines
    return union_by_name(
        read_files(spark, paths, header, columns)
        for header, paths in files_by_header.items()
    )


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header.removesuffix("\r")]))


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    paths = [*map(unquote, spark.read.text(path).inputFiles())]
    files_by_header = defaultdict(list)
    headers = run_concurrently(
        spark, [partial(first_line, spark, file) for file in paths]
    )
    for file, header in zip(paths, headers, strict=True):
        if header is not None:
            files_by_header[header.removeprefix("\ufeff")].append(file)
    return files_by_header


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        f"IF(endswith(`{column}`, '\\r'), left(`{column}`, length(`{column}`) - 1), `{column}`)"
    )


def _read_whole_files(
    spark: SparkSession, paths: list[str], header: str, columns: Sequence[str]
) -> DataFrame:
    """Read multiline CSV files. The parser infers the line ending from the header, so mixed endings need handling."""
    names = _parse_header(header)
    # Extra fields detect rows merged by mixed line endings. One is left unread so the parser skips a per-row check.
    fields = [f"field_{index}" for index in range(2 * len(names) + 1)]
    schema = ", ".join(f"{field} string" for field in fields)
    df = spark.read.options(**CSV_READ_OPTIONS).csv(paths, schema, enforceSchema=True)
    last_col = fields[len(names) - 1]
    if header.endswith("\r"):
        is_merged_row = (
            F.col(last_col).contains("\n")
            & F.coalesce(*fields[len(names) : -1]).isNotNull()
        )
        error_msg = F.format_string(
            "%s ends its header with CRLF but a row with LF", "_metadata.file_path"
        )
        df = df.filter(F.when(is_merged_row, F.raise_error(error_msg)).isNull())
    else:
        df = df.withColumn(last_col, blank_to_null(_strip_carriage_return(last_col)))
    return df.select(
        [F.col(fields[names.index(column)]).alias(column) for column in columns]
    )


def _read_lines(
    spark: SparkSession, paths: list[str], header: str, columns: Sequence[str]
) -> DataFrame:
    names = _parse_header(header)
    text_df = spark.read.text(paths, lineSep="\n")
    lines_df = text_df.select(
        _strip_carriage_return("value").alias("line"), "_metadata.file_path"
    )
    error_msg = F.format_string(
        "%s is declared to have one row per line, but has the line: %s",
        "file_path",
        "line",
    )
    fields = F.coalesce(
        split_fields(F.col("line"), LENIENT_FIELD), F.raise_error(error_msg)
    )
    parsed_df = lines_df.filter(
        ~F.col("line").isin("", header.removesuffix("\r"))
    ).select(fields.alias("fields"))
    return parsed_df.select(
        [
            blank_to_null(F.get("fields", names.index(column))).alias(column)
            for column in columns
        ]
    )
