"""Test helpers for building small tables and comparing results."""

import csv
import io
import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sitecat.sources.schemas import TableSpec

NAN, INF = float("nan"), float("inf")


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_open_shift(facility_id: int, start_time: str) -> dict:
    published_fields = {"status": "PUBLISHED", "external_visible": True}
    return {
        "id": 1,
        "facility_id": facility_id,
        "start_time_utc": parse_utc(start_time),
        **published_fields,
    }


def make_arrow_table(table: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: TableSpec, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(input_dir: Path, tables: dict[TableSpec, list[dict]]) -> str:
    """Write the tables as Parquet files to a job's input directory and return its path."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), input_dir / f"{table.name}.parquet"
        )
    return str(input_dir)


def load(input_dir: str, table: TableSpec) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table.name}.parquet").to_pylist()


def read_csv(table_dir: Path, separator: str = ",") -> list[dict]:
    """Read CSV output with the standard library parser, as an external consumer would."""
    rows = []
    for part_file in sorted(table_dir.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=separator, strict=True)
    return rows


def read_json(table_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for part_file in sorted(table_dir.rglob("*.json"))
        for line in part_file.read_bytes().splitlines()
    ]


def list_data_files(table_dir: Path) -> set[str]:
    """Return the relative paths of a table's part files. Every write generates new file names."""
    return {
        str(part_file.relative_to(table_dir)) for part_file in table_dir.rglob("part-*")
    }


def get_rewritten_partitions(files_before: set[str], table_dir: Path) -> set[str]:
    """Return the partitions whose files changed since an earlier ``list_data_files`` snapshot."""
    return {
        part_file.partition("/")[0]
        for part_file in files_before ^ list_data_files(table_dir)
    }


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def run_sql(input_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def _sort_key(value: object) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.6g}"
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, list | tuple):
        return repr([_sort_key(item) for item in value])
    return repr(value)


def _is_same(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_same, a, b))
    return type(a) is type(b) and a == b


def to_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a result to a list of tuples in deterministic order."""
    rows = records(result) if isinstance(result, DataFrame | pa.Table) else result
    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in rows),
        key=_sort_key,
    )


def assert_rows(
    actual: DataFrame | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order. NaN equals NaN."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_same(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_query_plan(df)


def sum_scan_metric(df: DataFrame, metric: str = "numOutputRows") -> int:
    """Sum a metric over the Parquet scans from the DataFrame's most recent collect."""

    def sum_subtree(node: object) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        return sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())
