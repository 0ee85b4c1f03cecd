"""Parse stored reporting server responses.

A body is either a record list, ``[{name: value}]``, or tabular,
``{"data": {"rows": [[value]], "cols": [{"display_name": name}]}}``. Each is parsed once within its partition, so
everything here except the schema drift report avoids shuffles and also works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.functions.columns import make_struct, standard_name
from sitecat.functions.json_values import (
    cast_token,
    as_string,
    as_text,
    is_json,
    parse_json,
    parse_tokens,
)
from sitecat.functions.text import MISSING_PLACEHOLDER, or_default
from sitecat.functions.times import LOCAL_ZONE, clock_text, parse_instant
from sitecat.sources.schemas import SHIFTS, TableSpec

ACCEPTED_OUTCOMES = ("record_list", "tabular")

_RECORD_LIST_SCHEMA = "array<map<string, string>>"
_TABULAR_SCHEMA = "struct<data: struct<rows: array<array<string>>, cols: array<struct<display_name: string>>>>"


def _parse_responses(responses: DataFrame, with_values: bool = False) -> DataFrame:
    """Add each response's ``outcome``, plus ``objects`` for a record list or ``header`` and ``rows`` for a table.

    Record values are only guaranteed to be JSON tokens if ``with_values`` is set; format detection does not need them.
    """
    parse_list = parse_tokens if with_values else parse_json
    body = F.when(F.col("http_status") == 200, F.col("body"))
    objects = F.col("objects")
    header = F.col("header")
    rows = F.col("rows")
    is_list = F.forall(objects, lambda entry: entry.isNotNull())
    is_tabular = F.forall(header, lambda name: name.isNotNull()) & F.forall(
        rows, lambda row: F.array_size(row) == F.array_size(header)
    )
    outcome = (
        F.when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(is_list, "record_list")
        .when(is_tabular, "tabular")
        .when(is_json(F.col("body")), "unexpected")
        .otherwise("bad_json")
    )
    parsed_columns = {
        "objects": parse_list(F.when(~body.startswith("{"), body), _RECORD_LIST_SCHEMA),
        "table": parse_tokens(F.when(~body.startswith("["), body), _TABULAR_SCHEMA)[
            "data"
        ],
    }
    return (
        responses.withColumns(parsed_columns)
        .withColumns(
            {
                "header": F.transform("table.cols.display_name", as_string),
                "rows": F.col("table.rows"),
            }
        )
        .withColumn("outcome", outcome)
    )


def _when_shape(if_record_list: Column, if_tabular: Column) -> Column:
    outcome = F.col("outcome")
    return F.when(outcome == "record_list", if_record_list).when(
        outcome == "tabular", if_tabular
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's format and record count, or its rejection reason."""
    record_count = _when_shape(F.array_size("objects"), F.array_size("rows")).cast(
        "bigint"
    )
    return _parse_responses(responses).select(
        "response_id", "dataset", "outcome", record_count.alias("record_count")
    )


def normalize_names_reversed(names: Column | str) -> Column:
    """Normalize field names and reverse their order, so that a lookup finds the last of any duplicates."""
    return F.reverse(F.transform(names, standard_name))


def extract_field_tokens(table: TableSpec, columns: Sequence[str]) -> list[Column]:
    """Extract the JSON tokens for ``columns``, plus ``extras``, from ``values`` and normalized, reversed ``names``."""

    def get_last_value(name: Column | str) -> Column:
        return F.get(
            "values",
            F.array_size("values") - F.array_position("names", name).cast("int"),
        )

    token_columns = [
        F.coalesce(*map(get_last_value, table.spellings.get(name, [name]))).alias(name)
        for name in columns
    ]
    declared_names = [
        alias for name in table.columns for alias in table.spellings.get(name, [name])
    ]
    extra_names = F.when(
        F.col("values").isNotNull(), F.array_except("names", F.lit(declared_names))
    )
    extras = F.map_from_entries(
        F.transform(
            extra_names, lambda name: F.struct(name, as_text(get_last_value(name)))
        )
    )
    return [*token_columns, extras.alias("extras")]


def cast_fields(table: TableSpec) -> list[Column]:
    """Cast each JSON token column to the type declared in the table's schema."""
    return [
        cast_token(F.col(column.name), column.dataType).alias(column.name)
        for column in table.schema
    ]


def _fields(
    responses: DataFrame, table: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Apply ``extract_field_tokens`` to each record. A response with no records yields one row of nulls."""
    records = _when_shape(
        F.transform(
            "objects",
            lambda entry: make_struct(
                keys=F.map_keys(entry), values=F.map_values(entry)
            ),
        ),
        F.transform(
            "rows",
            lambda row: make_struct(keys=F.lit(None).cast("array<string>"), values=row),
        ),
    )
    names_and_values = make_struct(
        names=F.coalesce("header", normalize_names_reversed("record.keys")),
        values=F.col("record.values"),
    )
    return (
        _parse_responses(
            responses.filter(F.col("dataset") == table.name), with_values=True
        )
        .withColumn("header", normalize_names_reversed("header"))
        .select(
            "response_id",
            "outcome",
            "header",
            F.posexplode_outer(records).alias("index", "record"),
        )
        .select(
            "response_id",
            "outcome",
            (F.col("index") + 1).alias("record_no"),
            F.inline(F.array(names_and_values)),
        )
        .select(
            "response_id", "outcome", "record_no", *extract_field_tokens(table, columns)
        )
    )


def parse_records_and_rejections(responses: DataFrame, table: TableSpec) -> DataFrame:
    """Return one dataset's typed records and rejected responses from a single parse.

    Materialize or cache the result, then split it with ``select_records`` and ``select_rejections``. ``extras``
    maps fields that are not in the table's schema to their values as strings.
    """
    tokens = _fields(responses, table, table.columns)
    return tokens.select(
        "response_id", "outcome", "record_no", *cast_fields(table), "extras"
    )


def select_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("record_no").isNotNull()).drop("outcome")


def select_rejections(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("outcome").isin(*ACCEPTED_OUTCOMES)).select(
        "response_id", "outcome"
    )


def ingest(responses: DataFrame, table: TableSpec) -> DataFrame:
    """Return the typed records from one dataset's accepted responses. Unparseable values become null."""
    return select_records(parse_records_and_rejections(responses, table)).drop("extras")


def expand_extras(records: DataFrame) -> DataFrame:
    """Flatten ``extras`` into one string column per field, appended in name order.

    A field whose name is empty or collides with an existing column gets the prefix ``extra_``.
    """
    fields = records.select(F.explode(F.map_keys("extras")).alias("field")).distinct()
    base_columns = records.drop("extras").columns
    extra_columns = {}
    for field in sorted(row["field"] for row in fields.collect()):
        name = field
        while not name or name in base_columns or name in extra_columns:
            name = f"extra_{name}"
        extra_columns[name] = F.col("extras")[field].alias(name)
    return records.select(*base_columns, *extra_columns.values())


def format_shift_times(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Format each fetched shift's start and finish in local time. Unparseable strings are passed through."""

    def format_time(name: str) -> Column:
        timestamp = parse_instant(F.col(name))
        formatted = F.when(timestamp.isNotNull(), clock_text(timestamp, zone))
        return formatted.otherwise(or_default(name, MISSING_PLACEHOLDER)).alias(
            name.removesuffix("_utc")
        )

    time_columns = ("start_time_utc", "finish_time_utc")
    return (
        select_records(_fields(responses, SHIFTS, time_columns))
        .withColumns({name: as_string(F.col(name)) for name in time_columns})
        .select("response_id", "record_no", *map(format_time, time_columns))
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Report, per dataset and field, how many responses have or lack it, its raw names and when it was seen."""
    key_sets = F.array_distinct(F.transform("objects", lambda entry: F.map_keys(entry)))
    raw_names = F.array_distinct(_when_shape(F.flatten(key_sets), F.col("header")))
    # A null field is a sentinel for "any field", so the same aggregation also counts each dataset's responses.
    fields = F.array_append(
        F.array_distinct(F.transform("spelled", standard_name)), F.lit(None)
    )
    name_variants = F.filter(
        "spelled", lambda name: standard_name(name) == F.col("field")
    )
    field_stats = (
        _parse_responses(responses)
        .select("dataset", "fetched_at", raw_names.alias("spelled"))
        .withColumn("field", F.explode(F.when(F.array_size("spelled") > 0, fields)))
        .select(
            "dataset",
            "field",
            "fetched_at",
            F.posexplode_outer(name_variants).alias("nth", "spelling"),
        )
        .groupBy("dataset", "field")
        .agg(
            F.count_if(or_default("nth", 0) == 0).alias("responses"),
            F.sort_array(F.collect_set("spelling")).alias("spellings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    missing_count = F.max("responses").over(Window.partitionBy("dataset")) - F.col(
        "responses"
    )
    return field_stats.select(
        "dataset",
        "field",
        "responses",
        missing_count.alias("lacking"),
        "spellings",
        "first_seen",
        "last_seen",
    ).filter(F.col("field").isNotNull())
