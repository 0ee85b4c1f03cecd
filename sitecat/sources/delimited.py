"""Read and write delimited UTF-8 text with a header and RFC 4180 quoting.

``write_delimited`` and ``read_job_output`` round-trip losslessly: null is an empty cell and the empty string is
a quoted empty cell. ``read_text_columns`` is for external files, whose header determines the columns.
"""

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitecat.algorithms.ordering import add_row_numbers
from sitecat.errors import CorruptInputError, ConfigurationError
from sitecat.functions.columns import normalize_column_names, with_column_no_pushdown
from sitecat.functions.text import null_if_missing
from sitecat.sources.splitting import assemble_records, location, read_fragments, state
from sitecat.sources.storage import is_write_complete, replacing, save_counted

# Quoted line breaks make a file unsplittable in Spark, so each file must be small enough for a single task.
ROWS_PER_FILE = 500_000
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
QUOTED_CELL = f'"{_QUOTED_CONTENT}"'

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "lineSep": "\n",
    "maxColumns": 2**17,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Spark reads a quoted empty cell as null unless nullValue is overridden, so use a value that never occurs in the data.
_SENTINEL = uuid4().hex
_POSITION_COLUMNS = ["_file", "_place"]


def write_delimited(frame: DataFrame, path: str, separator: str = ",") -> int:
    """Overwrite the directory at ``path`` with ``frame`` and return the number of rows written."""
    with replacing(frame.sparkSession, path) as staging_path:
        return save_counted(
            frame,
            staging_path,
            format="csv",
            **_WRITE_OPTIONS,
            sep=separator,
            maxRecordsPerFile=ROWS_PER_FILE,
        )


def read_job_output(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read the output of ``write_delimited``, failing if a header or cell does not match ``schema``."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": _SENTINEL,
    }
    return (
        spark.read.schema(schema)
        .options(**_WRITE_OPTIONS, **strict_options, sep=separator, multiLine=True)
        .csv(path)
    )


def read_output_header(
    spark: SparkSession, path: str, separator: str = ","
) -> list[str]:
    """Return the column names of a ``write_delimited`` output."""
    return (
        spark.read.options(**_WRITE_OPTIONS, sep=separator, multiLine=True)
        .csv(path)
        .columns
    )


def split_cells(record: Column, separator: str) -> Column:
    """Split a record into an array of unquoted cells. Text after a closing quote stays part of the same cell."""

    def unquote(cell: Column) -> Column:
        content, suffix = (
            F.regexp_extract(cell, rf'(?s)"({_QUOTED_CONTENT})"(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            cell.startswith('"'),
            F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
        ).otherwise(cell)

    sep_pattern = re.escape(separator)
    cell_pattern = F.lit(f"((?:{QUOTED_CELL})?+[^{sep_pattern}]*+){sep_pattern}")
    unquoted_cells = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(separator)), cell_pattern, 1),
        unquote,
    )
    return F.when(record.contains('"'), unquoted_cells).otherwise(
        F.split(record, sep_pattern)
    )


def read_text_columns(
    spark: SparkSession, path: str, separator: str = ",", position: str | None = None
) -> DataFrame:
    """Read files that share a header as string columns with normalized names.

    Job output is read losslessly. In external files, empty strings and tokens like 'N/A' become null, lines may
    end in LF or CRLF, and blank lines and repeated headers are skipped. A quote starts a quoted cell only as the
    cell's first character, and is a literal anywhere else. An unclosed quoted cell, a record with more cells than
    the header, or mismatched headers raise ``CorruptInputError``.

    If ``separator`` does not split the header, fall back to a comma (or to a semicolon if ``separator`` is a comma).
    If ``position`` names a column that is not in the header, add it as a row number in file order.
    """
    if len(separator) != 1 or separator in '"\r\n':
        raise ConfigurationError(
            "the separator must be one character, and neither a quote nor a line end"
        )
    fallback_separator = ";" if separator == "," else ","
    read_files = (
        _read_internal_files if is_write_complete(spark, path) else _read_external_files
    )
    return read_files(spark, path, separator, fallback_separator, position).drop(
        *_POSITION_COLUMNS
    )


def _read_internal_files(
    spark: SparkSession, path: str, separator: str, other: str, position: str | None
) -> DataFrame:
    reader = spark.read.options(
        **_WRITE_OPTIONS, nullValue=_SENTINEL, multiLine=True, enforceSchema=False
    )
    df = reader.csv(path, sep=separator)
    if len(df.columns) == 1:
        df = reader.csv(path, sep=other)
    df = normalize_column_names(df.select("*", *location()))
    return (
        df
        if position in (None, *df.columns)
        else add_row_numbers(df, [], _POSITION_COLUMNS, position)
    )


def _read_external_files(
    spark: SparkSession, path: str, separator: str, other: str, position: str | None
) -> DataFrame:
    """Read the files as lines so that they can be split across tasks, and validate every record before use."""
    lines = read_fragments(spark, path, "\n")
    records = _clean_lines(lines)
    first_record = records.first()
    if first_record is None:
        return lines.select(F.lit(0).alias(position) if position else "_file").limit(0)
    header = first_record["text"]
    separator = separator if separator in header or other not in header else other
    # If every line is a complete record, no line starts inside quotes and no shuffle is needed.
    if not _find_malformed_records(records, header, separator).isEmpty():
        records = _clean_lines(
            assemble_records(lines, _quote_state_transition(separator), "\n")
        ).withColumnRenamed("record_no", "_place")
        if re.fullmatch(_unclosed_quote_pattern(separator), header):
            header = records.orderBy(*_POSITION_COLUMNS).first()["text"]
        if (
            malformed_record := _find_malformed_records(records, header, separator)
            .orderBy(*_POSITION_COLUMNS)
            .first()
        ):
            raise CorruptInputError(
                "{_file} has {problem} in the record that starts {start!r}".format_map(
                    malformed_record
                )
            )
    if len(lines.inputFiles()) > 1:
        headers = records.groupBy("_file").agg(
            F.min_by("text", "_place").alias("header")
        )
        if mismatch := headers.filter(F.col("header") != header).first():
            raise CorruptInputError(
                f"{mismatch['_file']} has another header than the files beside it"
            )
    data_df = records.filter(F.col("text") != header)
    column_names = _deduplicate_column_names(_parse_header(header, separator))
    if position not in (None, *column_names):
        data_df = add_row_numbers(data_df, [], _POSITION_COLUMNS, position)
    columns = [
        null_if_missing(F.get("cells", i)).alias(name)
        for i, name in enumerate(column_names)
    ]
    split_df = with_column_no_pushdown(
        data_df, "cells", split_cells(F.col("text"), separator)
    )
    return split_df.select(*columns, *data_df.drop("text").columns)


def _clean_lines(lines: DataFrame) -> DataFrame:
    text = F.col("text")
    without_trailing_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines.filter(~text.isin("", "\r")).withColumn("text", without_trailing_cr)


def _parse_header(header: str, separator: str) -> list[str]:
    sep_pattern = re.escape(separator)
    cells = re.findall(
        f'(?:"({_QUOTED_CONTENT})")?+([^{sep_pattern}]*+){sep_pattern}',
        header + separator,
    )
    return [quoted.replace('""', '"') + unquoted for quoted, unquoted in cells]


def _unclosed_quote_pattern(separator: str) -> str:
    """Return a regex matching text that starts at a cell boundary and ends inside a quoted cell."""
    sep_pattern = re.escape(separator)
    return f'(?:(?:{QUOTED_CELL}|(?!"))[^{sep_pattern}]*+{sep_pattern})*+"{_QUOTED_CONTENT}'


def _quote_state_transition(separator: str) -> Column:
    """Return whether a line ends inside a quoted cell, for both start states: new record and open quoted cell."""
    text = F.col("text")
    ends_in_quotes = [
        F.concat(F.lit(prefix), text).rlike(
            rf"\A{_unclosed_quote_pattern(separator)}\z"
        )
        for prefix in ("", '"')
    ]
    return F.when(text.contains('"'), F.array(*map(state, ends_in_quotes))).otherwise(
        F.array(state(0), state(1))
    )


def _find_malformed_records(
    records: DataFrame, header: str, separator: str
) -> DataFrame:
    """Return the position, error description (``problem``) and leading text (``start``) of each malformed record.

    Text may follow a closing quote only on the same line as the opening quote. On a later line, that quote far more
    likely opens another cell, and accepting it would merge all the records in between.
    """
    sep_pattern = re.escape(separator)
    text = F.col("text")
    unquoted_pattern = rf"[^{sep_pattern}\r\n]*+"
    cell_pattern = rf'(?>"(?:[^"\n]++|"")*+"{unquoted_pattern}|{QUOTED_CELL}(?![^{sep_pattern}])|(?!"){unquoted_pattern})'
    max_separators = len(_parse_header(header, separator)) - 1
    error_reason = (
        F.when(
            text.rlike(rf"\A(?:{cell_pattern}{sep_pattern})*+{cell_pattern}\z"),
            "more cells than the header",
        )
        .when(
            text.rlike(rf"\A(?:{cell_pattern}{sep_pattern})*+{cell_pattern}\r"),
            "a carriage return outside quotes",
        )
        .otherwise("a quoted cell that is never closed")
    )
    malformed_df = records.filter(
        ~text.rlike(
            rf"\A{cell_pattern}(?:{sep_pattern}{cell_pattern}){{0,{max_separators}}}+\z"
        )
    )
    return malformed_df.select(
        *_POSITION_COLUMNS,
        error_reason.alias("problem"),
        F.left(text, F.lit(80)).alias("start"),
    )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Normalize column names, appending the 1-based position to blank or duplicate names."""
    normalized = [name.strip().lower().replace(" ", "_") for name in header]
    return [
        name if name and name not in normalized[:i] else f"{name}_{i + 1}"
        for i, name in enumerate(normalized)
    ]
