"""Helpers for columns whose names or presence vary between sources."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sitecat.errors import MissingInputError

# Identifier and code columns, which must be excluded from text cleaning.
CODE_COLUMNS = (
    "id",
    "facility_id",
    "professional_id",
    "shift_id",
    "postal_code",
    "phone_number",
)


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def standard_name(name: Column) -> Column:
    """Normalize a column of field names: lowercase them and replace spaces with underscores."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lowercase the column names, and replace inner spaces with underscores."""
    names = df.columns
    normalized_names = [name.strip().lower().replace(" ", "_") for name in names]
    return df if normalized_names == names else df.toDF(*normalized_names)


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    existing_columns = set(df.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise MissingInputError(
            f"{table_name} lacks the columns: {', '.join(missing_columns)}"
        )


def coalesce_column_aliases(
    df: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rename columns to their canonical names. If several aliases are present, take the first non-null value."""
    existing_columns = set(df.columns)
    for canonical_name, names in aliases.items():
        present_aliases = [name for name in names if name in existing_columns]
        if present_aliases and present_aliases != [canonical_name]:
            first, *others = present_aliases
            df = df.withColumn(first, F.coalesce(*present_aliases)).drop(*others)
            df = df.withColumnRenamed(first, canonical_name)
    return df


def add_missing_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Add each named column that is missing from the DataFrame, as nulls of the given type."""
    existing_columns = set(df.columns)
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in existing_columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def get_text_columns(df: DataFrame, skip: Collection[str] = CODE_COLUMNS) -> list[str]:
    """Return the names of the free-text columns: all string columns not listed in ``skip``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name.lower() not in skip
    ]


def make_struct(**fields: object) -> Column:
    """Build a struct from columns or literals, using the keywords as field names."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but block predicate pushdown so that ``value`` is not evaluated twice.

    Spark pushes a filter on a new column below the projection by inlining the column's expression. It cannot
    do so if the column comes from a generator, even one that yields a single row.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))
