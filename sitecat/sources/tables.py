"""Locate a job's input tables and conform them to their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType

from sitecat.errors import MissingInputError
from sitecat.functions.columns import (
    coalesce_column_aliases,
    named,
    require_columns,
    normalize_column_names,
)
from sitecat.functions.text import id_text
from sitecat.functions.times import parse_instant
from sitecat.reporting import logger
from sitecat.sources import storage
from sitecat.sources.builtin import BUILTIN_ROWS
from sitecat.sources.delimited import read_text_columns
from sitecat.sources.reply_files import read_reply
from sitecat.sources.responses import expand_extras
from sitecat.sources.schemas import TIMESTAMP, INT, LONG, TEXT, TableSpec
from sitecat.sources.warehouse import HOT_KEY_COLUMN

REPLY_EXTENSION = ".json"
_EXTENSIONS = (".parquet", ".csv", REPLY_EXTENSION, "")
_ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Inputs:
    """Input table locations, in order of precedence: explicit ``paths``, the catalog ``database``, then ``folder``."""

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    database: str | None = None


InputSource = str | Inputs


def as_inputs(data: InputSource) -> Inputs:
    return data if isinstance(data, Inputs) else Inputs(str(data))


def find_table_path(
    spark: SparkSession,
    data: InputSource,
    table: TableSpec,
    extensions: Sequence[str] = _EXTENSIONS,
) -> str | None:
    """Return the path of a table stored as ``NAME.parquet``, ``NAME.csv``, ``NAME.json`` or folder ``NAME``, if any."""
    inputs = as_inputs(data)
    if table.name in inputs.paths:
        path = inputs.paths[table.name]
        if not storage.exists(spark, path):
            raise MissingInputError(f"{table.name} is not at {path}")
        return path
    folder = inputs.folder.rstrip("/")
    candidates = [
        name + extension
        for name in (table.name, *table.written_as)
        for extension in extensions
    ]
    if found := next(
        (name for name in candidates if storage.exists(spark, f"{folder}/{name}")), None
    ):
        return f"{folder}/{found}"
    if not storage.exists(spark, folder):
        raise MissingInputError(f"there is no folder {folder}")
    return storage.find_orphaned_output(spark, folder, candidates)


def find_catalog_table(
    spark: SparkSession, data: InputSource, table: TableSpec
) -> str | None:
    """Return the table's qualified name if it should be read from the catalog, otherwise None."""
    database = as_inputs(data).database
    if database is None or has_explicit_path(data, table):
        return None
    if not spark.catalog.databaseExists(database):
        raise MissingInputError(f"there is no database {database}")
    name = f"{database}.{table.name}"
    return name if spark.catalog.tableExists(name) else None


def has_table(spark: SparkSession, data: InputSource, table: TableSpec) -> bool:
    return bool(
        find_catalog_table(spark, data, table) or find_table_path(spark, data, table)
    )


def get_table_version(
    spark: SparkSession, data: InputSource, table: TableSpec
) -> str | None:
    """Return a fingerprint that changes when the table is rewritten, appended to or republished; None if missing."""
    if name := find_catalog_table(spark, data, table):
        return sha256(
            "\n".join(sorted(spark.table(name).inputFiles())).encode()
        ).hexdigest()
    path = find_table_path(spark, data, table)
    return path and storage.fingerprint(spark, path)


def has_explicit_path(data: InputSource, table: TableSpec) -> bool:
    """Return whether the caller specified a path for this table."""
    return table.name in as_inputs(data).paths


def require_table_path(spark: SparkSession, data: InputSource, table: TableSpec) -> str:
    """Return the table's path, or raise ``MissingInputError`` if it is not found."""
    path = find_table_path(spark, data, table)
    if path is None:
        raise MissingInputError(f"no table {table.name} in {data}")
    return path


def read_table(
    spark: SparkSession, data: InputSource, table: TableSpec, extras: bool = False
) -> DataFrame:
    """Read a required table."""
    if name := find_catalog_table(spark, data, table):
        return conform_to_schema(spark.table(name).drop(HOT_KEY_COLUMN), table, extras)
    return read_path(spark, require_table_path(spark, data, table), table, extras)


def read_non_empty(
    spark: SparkSession, data: InputSource, table: TableSpec, extras: bool = False
) -> DataFrame:
    """Read a table and raise if it is empty, so that an empty extract never overwrites valid output."""
    df = read_table(spark, data, table, extras)
    if df.isEmpty():
        raise MissingInputError(f"{table.name} has no rows")
    return df


def read_optional(
    spark: SparkSession, data: InputSource, table: TableSpec, extras: bool = False
) -> DataFrame:
    """Read an optional table. If it is missing, return the built-in rows of a lookup table or an empty DataFrame."""
    if has_table(spark, data, table):
        return read_table(spark, data, table, extras)
    rows = BUILTIN_ROWS.get(table.name)
    logger.info(
        "no table %s in %s; going on with %s rows",
        table.name,
        data,
        "built-in" if rows else "no",
    )
    return (
        spark.createDataFrame(rows, table.schema)
        if rows
        else empty_frame(spark, table.schema)
    )


def read_path(
    spark: SparkSession, path: str, table: TableSpec, extras: bool = False
) -> DataFrame:
    """Read a saved JSON response, or a Parquet or delimited file or folder, and conform it to the table's schema."""
    size_bytes = storage.file_size(spark, path)
    if path.endswith(".csv") or (
        size_bytes is None and storage.has_glob_match(spark, f"{path}/*.csv")
    ):
        raw_df = read_text_columns(
            spark, path, table.separator, position=table.position
        )
    elif path.endswith(REPLY_EXTENSION):
        parsed_df = read_reply(spark, path, table)
        if table.position:
            parsed_df = parsed_df.withColumn(
                table.position, F.coalesce(table.position, "record_no")
            )
        raw_df = (expand_extras(parsed_df) if extras else parsed_df).drop("record_no")
    else:
        raw_df = spark.read.parquet(path)
    df = conform_to_schema(raw_df, table, extras)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        table.holds_documents
        and size_bytes is not None
        and size_bytes < parallelism * _ROW_GROUP_BYTES
    ):
        # A single file has too few row groups to parallelize document parsing across all cores.
        return df.repartition(parallelism, table.columns[0])
    return df


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def conform_to_schema(
    df: DataFrame, table: TableSpec, extras: bool = False
) -> DataFrame:
    """Rename, reorder and cast columns to match the table's schema. Values that cannot be cast become null.

    With ``extras``, undeclared columns are appended unchanged.
    """
    df = coalesce_column_aliases(normalize_column_names(df), table.spellings)
    if df.schema == table.schema:
        return df
    require_columns(df, table.required, table.name)
    source_types = {column.name: column.dataType for column in df.schema}
    return df.select(
        *[
            _cast_column(
                column.name, source_types.get(column.name), column.dataType
            ).alias(column.name)
            for column in table.schema
            if column.name in source_types or column.name not in table.omissible
        ],
        *[named(name) for name in source_types if extras and name not in table.columns],
    )


def _cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None:
        return F.lit(None).cast(target_type)
    if target_type == TIMESTAMP and source_type in (TEXT, TimestampNTZType()):
        return parse_instant(F.col(name).cast("string"))
    if target_type in (INT, LONG) and source_type not in (INT, LONG):
        return id_text(F.col(name)).try_cast(target_type)
    return F.col(name).try_cast(target_type)
