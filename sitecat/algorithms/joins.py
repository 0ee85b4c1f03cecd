"""Skew-tolerant many-to-one joins and per-key deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A table within both limits can be inlined in the query plan and scanned per row, avoiding a shuffle.
INLINE_ROWS = 1_000
MAX_INLINE_CHARACTERS = 1_000_000

Keys = str | Sequence[str]


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def skew_safe_join(
    rows: DataFrame, table: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with one or very few rows per key.

    Spark broadcasts the table if it is small enough, and otherwise splits the skewed partitions of
    ``rows`` across tasks. It does not split a join that shares its partitioning with an upstream or
    downstream operator, such as the aggregation that built the table. Copying the join keys with ``least``
    hides that equivalence from the optimizer, so the join gets its own shuffles and can be split.

    ``rows`` is never broadcast. Spark's size estimates ignore ``explode``, so an inner join could
    broadcast a large DataFrame by mistake; inner joins are therefore run as filtered left joins.
    """
    keys = _normalize_keys(on)
    left_keys, right_keys = (
        {f"_{side}_{key}": F.least(key, key) for key in keys}
        for side in ("left", "right")
    )
    key_pairs = [
        (F.col(left_key), F.col(right_key))
        for left_key, right_key in zip(left_keys, right_keys, strict=True)
    ]
    condition = [left_key == right_key for left_key, right_key in key_pairs]
    rows = rows.withColumns(left_keys)
    table = table.withColumns(right_keys).drop(*keys)
    if how == "inner":
        left_key, right_key = key_pairs[0]
        joined = rows.join(table, condition, "left").filter(
            left_key.isNotNull() & left_key.eqNullSafe(right_key)
        )
    else:
        joined = rows.join(table, condition, how)
    return joined.drop(*left_keys, *right_keys)


def first_per_key(rows: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Each task reduces its own rows before the shuffle.

    Ranking the rows instead of packing them into a struct lets Spark prune unused columns before the shuffle.
    """
    keys = _normalize_keys(keys)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_normalize_keys(order_by))
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .select(*keys, *rows.drop(*keys).columns)
    )


def last_per_key(rows: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``."""
    return _one_per_key(
        rows, _normalize_keys(keys), _normalize_keys(order_by), F.max_by
    )


def _one_per_key(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*[name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(*keys)
        .agg(agg_func(values, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by high-cardinality keys before a step that is expensive relative to its input size.

    Otherwise Spark would run a small input in only a few tasks, regardless of the cost per row.
    """
    # After an aggregation on the same keys, Spark would skip a repartition on the unhashed keys and then coalesce.
    return rows.repartition(
        get_target_parallelism(rows.sparkSession), F.xxhash64(*keys)
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep the cluster busy."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def inline_if_small(
    table: DataFrame, order_by: str, max_rows: int = INLINE_ROWS
) -> Column | None:
    """Return the table as a literal array of structs sorted by ``order_by``, or None if it is too large."""
    max_rows = min(max_rows, INLINE_ROWS)
    head = table.orderBy(order_by).limit(max_rows + 1)
    json_rows = [row[0] for row in head.select(F.to_json(F.struct("*"))).collect()]
    if len(json_rows) > max_rows or sum(map(len, json_rows)) > MAX_INLINE_CHARACTERS:
        return None
    return F.from_json(
        F.lit(f"[{','.join(json_rows)}]"), f"array<{table.schema.simpleString()}>"
    )
