"""Strict ingestion of CSV files that were delivered as a table of lines.

Spark's CSV reader maps fields by position and silently repairs invalid quoting. This module
resolves columns from each file's own header and flags malformed lines instead of repairing them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.functions.text import blank_to_null
from promolens.operators.joins import lookup

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
STRICT_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Like Spark's reader, treat a quote inside an unquoted field as a literal character.
LENIENT_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column, pattern: str = STRICT_FIELD) -> Column:
    """Split a line into unquoted fields, or return null if any field does not match ``pattern``."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({pattern}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{pattern}(?:,{pattern})*+\z"),
        F.transform(quoted_fields, unquote),
    )


def parse_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-empty data line of ``lines_df`` (file_name, line_no, line_text) and add an ``outcome``.

    The outcome is ``bad_header`` if line 1 of the file does not contain each of ``columns`` exactly
    once, ``malformed`` if the line has invalid quoting or the wrong field count, and ``loaded``
    otherwise. Only loaded lines have values in ``columns``; empty fields become null.
    """
    lines_df = lines_df.withColumn("_text", F.regexp_replace("line_text", r"\r\z", ""))
    records_df = lines_df.filter("line_no > 1 AND _text <> ''").withColumn(
        "_fields", split_fields(F.col("_text"))
    )
    classified_df = lookup(
        records_df, _infer_file_layouts(lines_df, columns), "file_name", "left"
    ).withColumn(
        "outcome",
        F.expr("""CASE WHEN _width IS NULL THEN 'bad_header'
                       WHEN array_size(_fields) = _width THEN 'loaded'
                       ELSE 'malformed' END"""),
    )
    values = [
        blank_to_null(
            F.expr(
                f"IF(outcome = 'loaded', try_element_at(_fields, _places[{index}]), NULL)"
            )
        ).alias(name)
        for index, name in enumerate(columns)
    ]
    return classified_df.select("file_name", "line_no", "line_text", "outcome", *values)


def _infer_file_layouts(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the field count and the positions of ``columns`` for each file with a valid header."""
    header = F.col("_header")
    declared = F.lit(list(columns))
    without_bom = F.regexp_replace("_text", "\\A\ufeff", "")
    return (
        lines_df.filter("line_no = 1")
        .withColumn("_header", split_fields(without_bom))
        .filter(
            F.forall(
                declared,
                lambda name: F.array_size(header)
                - F.array_size(F.array_remove(header, name))
                == 1,
            )
        )
        .select(
            "file_name",
            F.array_size(header).alias("_width"),
            F.transform(
                declared, lambda name: F.array_position(header, name).cast("int")
            ).alias("_places"),
        )
    )
