"""The input contract for document DataFrames, and helpers for joining operator results back to their rows.

A document DataFrame has an integer ``doc_id`` and a ``text``. Both are nullable, ids and entire rows may be
duplicated, and additional columns are allowed. Null text is treated as an empty string. Where order matters,
null ids sort last. An operator that adds a column overwrites any input column of the same name and leaves
the others unchanged.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NULL_ID_SENTINEL = 2**63 - 1
# Composite key that distinguishes rows even with null or duplicate ids. Rows with equal keys get equal results.
ROW_KEY_COLUMNS = ("row_id", "row_hash")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, since Spark accepts such bytes but Python does not."""
    return F.make_valid_utf8(text_or_empty())


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key(*extra_cols: str) -> list[Column]:
    """Return the ``ROW_KEY_COLUMNS`` expressions. ``extra_cols`` names other columns that the result depends on."""
    row_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    extra_hash_inputs = [F.to_json(F.struct(*extra_cols))] if extra_cols else []
    return [
        row_id.alias(ROW_KEY_COLUMNS[0]),
        F.xxhash64(text_or_empty(), *extra_hash_inputs).alias(ROW_KEY_COLUMNS[1]),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until no existing column name contains it."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def limit_per_key(
    max_rows: int, df: DataFrame, keys: Sequence[str], order: Column | None = None
) -> DataFrame:
    """Keep at most ``max_rows`` rows per key. Tasks drop excess rows before the shuffle, so hot keys are safe."""
    row_number_col = unique_column_name(df, "copy")
    window = Window.partitionBy(*keys).orderBy(keys[0] if order is None else order)
    return (
        df.withColumn(row_number_col, F.row_number().over(window))
        .filter(F.col(row_number_col) <= max_rows)
        .drop(row_number_col)
    )


def with_row_key(docs: DataFrame, *extra_cols: str) -> tuple[DataFrame, list[str]]:
    """Add the row key columns under non-conflicting names, and return the DataFrame and those names."""
    key_cols = [unique_column_name(docs, name) for name in ROW_KEY_COLUMNS]
    return (
        docs.withColumns(dict(zip(key_cols, row_key(*extra_cols), strict=True))),
        key_cols,
    )


def annotate_documents(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Join ``results`` to the documents and add the columns returned by ``derive_columns(result)``.

    ``results`` has ``ROW_KEY_COLUMNS`` and one value column, with at most one row per key. Unmatched documents get null.
    It grows with the corpus, so it is never broadcast, and a shuffle hash join avoids sorting the texts.
    """
    keyed_docs, key_cols = with_row_key(docs)
    result_col = unique_column_name(docs, "finding")
    joined = skew_safe_join(
        keyed_docs, results.toDF(*key_cols, result_col).hint("shuffle_hash"), key_cols
    )
    return joined.withColumns(dict(derive_columns(F.col(result_col)))).drop(
        *key_cols, result_col
    )
