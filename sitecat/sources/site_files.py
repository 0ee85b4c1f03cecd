"""Parse delimited site files that are stored one file per row, each with its own header.

Spark's CSV reader needs one schema for all files, so these are parsed with regular expressions instead. The
patterns never backtrack, which keeps parsing linear in file length, and no step requires a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.functions.columns import standard_name, with_column_no_pushdown
from sitecat.functions.numbers import parse_decimal
from sitecat.functions.text import (
    MISSING_PLACEHOLDER,
    id_text,
    null_if_missing,
    or_default,
)
from sitecat.sources.delimited import QUOTED_CELL, split_cells

SEPARATORS = (",", ";")

# Known header aliases for each standard column, in priority order.
HEADER_ALIASES = {
    "facility_id": ("facility_id", "id"),
    "facility_name": ("nombre_correcto", "facility_name", "name", "public_name"),
    "city": ("ciudad", "address_city", "city"),
    "address": ("direccion", "address"),
    "latitude": ("latitud_corregida", "address_latitude", "latitude"),
    "longitude": ("longitud_corregida", "address_longitude", "longitude"),
}

_RECORD_PATTERN = rf'(?:{QUOTED_CELL}|[^"\r\n]++|\r(?!\n))++'


def _when_separator(build_expr: Callable[[str], Column]) -> Column:
    """Branch on the row's ``sep``, so that each branch has a constant regex that is compiled only once."""
    return F.coalesce(
        *[
            F.when(F.col("sep") == separator, build_expr(separator))
            for separator in SEPARATORS
        ]
    )


def _content_without_bom() -> Column:
    content = F.col("content")
    return F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )


def _has_valid_quoting(separator: str) -> Column:
    """Check that every quote character belongs to a fully quoted cell."""
    quoted_cell_pattern = rf"(?<![^{separator}\n]){QUOTED_CELL}(?={separator}|\r?\n|\z)"
    return _content_without_bom().rlike(rf'\A(?:[^"]++|{quoted_cell_pattern})*+\z')


def _split_line(line: Column) -> Column:
    return _when_separator(lambda separator: split_cells(line, separator))


def parse_site_files(files: DataFrame) -> DataFrame:
    """Return one row per record with ``header`` and ``cells``. A file with no records yields a row with null cells."""
    lines = F.when(
        _when_separator(_has_valid_quoting),
        F.regexp_extract_all(_content_without_bom(), F.lit(_RECORD_PATTERN), 0),
    )
    data_lines = F.slice("lines", F.lit(2), F.array_size("lines"))
    header = F.transform(
        _split_line(F.get("lines", 0)), lambda name: standard_name(F.trim(name))
    )
    records = (
        files.select("file_id", "sep", lines.alias("lines"))
        .withColumns({"header": header, "readable": F.col("lines").isNotNull()})
        .select(
            "file_id",
            "sep",
            "readable",
            "header",
            F.posexplode_outer(data_lines).alias("index", "line"),
        )
        .withColumn("record_no", F.col("index") + 1)
    )
    return with_column_no_pushdown(records, "cells", _split_line(F.col("line"))).drop(
        "index", "line"
    )


def _filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.array_size("cells") <= F.array_size("header"))


def find_parse_errors(parsed: DataFrame) -> DataFrame:
    """Report skipped input: unparseable files, and records with more cells than their header."""
    error_reason = (
        F.when(~F.col("sep").isin(*SEPARATORS), "unknown_separator")
        .when(~F.col("readable"), "broken_quoting")
        .when(F.array_size("cells") > F.array_size("header"), "overlong_record")
    )
    return parsed.select("file_id", "record_no", error_reason.alias("problem")).dropna(
        subset="problem"
    )


def explode_cells(parsed: DataFrame) -> DataFrame:
    """Return one row per record and header column. Missing-value tokens and omitted trailing cells become null."""
    columns = F.posexplode(F.arrays_zip("header", "cells")).alias("place", "column")
    return (
        _filter_valid_records(parsed)
        .select("file_id", "record_no", columns)
        .select(
            "file_id",
            "record_no",
            (F.col("place") + 1).alias("column_no"),
            F.col("column.header").alias("column_name"),
            null_if_missing(F.col("column.cells")).alias("cell"),
        )
    )


def standardize(files: DataFrame) -> DataFrame:
    """Map each record to the standard columns, taking each from the first header alias that has a value."""

    def coalesce_aliases(aliases: tuple[str, ...]) -> Column:
        def get_cell(alias: str) -> Column:
            matching_cells = F.zip_with(
                "header",
                "cells",
                lambda name, cell: F.when(name == alias, null_if_missing(cell)),
            )
            return F.when(
                F.array_contains("header", alias),
                F.get(F.array_compact(matching_cells), 0),
            )

        return F.coalesce(*map(get_cell, aliases))

    records = _filter_valid_records(parse_site_files(files)).withColumns(
        {name: coalesce_aliases(aliases) for name, aliases in HEADER_ALIASES.items()}
    )
    return records.select(
        "file_id",
        "record_no",
        id_text(F.col("facility_id")).alias("facility_id"),
        *[
            or_default(name, MISSING_PLACEHOLDER).alias(name)
            for name in ("facility_name", "city", "address")
        ],
        *[parse_decimal(F.col(name)).alias(name) for name in ("latitude", "longitude")],
    )
