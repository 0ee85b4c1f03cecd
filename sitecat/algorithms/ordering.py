"""Skew-tolerant running totals, row numbers and lag/lead per key.

A plain window sends all rows of a key to one task. Here the rows are range-partitioned into slices at sampled
boundaries, the window runs per key and slice, and the few keys that span a boundary are combined using
one summary row per slice. Sampling only affects the boundaries; results are exact.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.sources.storage import materialize

ROWS_PER_SLICE = 200_000
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 10
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the most frequent key."""
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


class OrderedRows:
    """Builder that adds window columns to rows partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``largest_group`` is an optional upper bound on the rows per key, for callers that can supply one more cheaply
    than by counting ``rows``. If it fits in one slice, plain windows are used and nothing is materialized or sampled.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        largest_group: int | None = None,
    ) -> None:
        self._keys = list(keys)
        if largest_group is None:
            largest_group = max_group_size(rows, keys)
        self._is_cut = largest_group > ROWS_PER_SLICE
        if self._is_cut:
            # A materialized random tie-breaker lets slice boundaries fall even between exact duplicates.
            self._order = [*order_by, "_tie"]
            materialized = materialize(rows.withColumn("_tie", F.rand()), "ordered")
            self._rows = _assign_slices(materialized, self._keys, self._order)
        else:
            self._order = list(order_by)
            self._rows = rows.withColumn("_slice", F.lit(0))
        self._in_slice = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)

    def running_sum(self, name: str, amount: Column) -> "OrderedRows":
        """Add the cumulative sum of ``amount`` per key, including the current row."""
        slice_sum = F.sum(amount).over(
            self._in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        carry = self._carry(
            F.sum(amount),
            lambda subtotal, window: F.sum(subtotal).over(window) - subtotal,
        )
        return self._add(name, slice_sum + F.coalesce(carry, F.lit(0)))

    def previous(self, name: str, value: Column) -> "OrderedRows":
        """Add ``value`` from the key's previous row (lag), or null on its first row."""
        last_in_slice = F.max_by(value, F.struct(*self._order))
        carry = self._carry(
            last_in_slice, lambda summary, window: F.lag(summary).over(window)
        )
        return self._add_neighbour(name, F.lag(F.struct(value.alias("value"))), carry)

    def following(self, name: str, value: Column) -> "OrderedRows":
        """Add ``value`` from the key's next row (lead), or null on its last row."""
        first_in_slice = F.min_by(value, F.struct(*self._order))
        carry = self._carry(
            first_in_slice, lambda summary, window: F.lead(summary).over(window)
        )
        return self._add_neighbour(name, F.lead(F.struct(value.alias("value"))), carry)

    def to_frame(self) -> DataFrame:
        return self._rows.drop("_slice", "_spans_cut", "_tie")

    def _add_neighbour(
        self, name: str, neighbour: Column, carry: Column
    ) -> "OrderedRows":
        self._rows = self._rows.withColumn(name, neighbour.over(self._in_slice))
        return self._add(
            name, F.when(F.col(name).isNotNull(), F.col(name)["value"]).otherwise(carry)
        )

    def _add(self, name: str, value: Column) -> "OrderedRows":
        self._rows = self._rows.withColumn(name, value).drop("_carried")
        return self

    def _carry(
        self, summary: Column, window_func: Callable[[Column, WindowSpec], Column]
    ) -> Column:
        """Join each slice's carry-over value from the key's other slices to its rows, and return that column."""
        if not self._is_cut:
            return F.lit(None)
        join_key = F.struct(*self._keys, "_slice")
        summaries = (
            self._rows.filter("_spans_cut")
            .groupBy(*self._keys, "_slice")
            .agg(summary.alias("_part"))
        )
        carry = window_func(
            F.col("_part"), Window.partitionBy(*self._keys).orderBy("_slice")
        )
        carry_df = summaries.select(join_key.alias("_piece"), carry.alias("_carried"))
        # Only a slice's first and last keys can span a boundary, so at most 2 * MAX_SLICES rows are broadcast.
        self._rows = self._rows.join(
            F.broadcast(carry_df), join_key == F.col("_piece"), "left"
        ).drop("_piece")
        return F.col("_carried")


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, or across the whole DataFrame if ``keys`` is empty."""
    return (
        OrderedRows(rows, keys, order_by, largest_group)
        .running_sum(name, F.lit(1))
        .to_frame()
    )


def exact_medians(
    rows: DataFrame, key: str, value: str, largest_group: int | None = None
) -> DataFrame:
    """Return the ``median`` of each key's non-null values.

    Uses cumulative counts because Spark's built-in median collects all values of a key in one task.
    """
    value_counts = rows.dropna(subset=value).groupBy(key, value).count()
    group_sizes = value_counts.groupBy(key).agg(F.sum("count").alias("size"))
    ranked = OrderedRows(value_counts, [key], [value], largest_group).running_sum(
        "through", F.col("count")
    )
    midpoint = F.col("size") / 2
    cum_count = F.col("through")
    middle_values = skew_safe_join(ranked.to_frame(), group_sizes, key, "inner").filter(
        midpoint.between(cum_count - F.col("count"), cum_count)
    )
    return middle_values.groupBy(key).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias("median")
    )


def _assign_slices(rows: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Add each row's slice index and a flag for whether its key spans a slice boundary."""
    total = rows.count()
    num_slices = min(math.ceil(total / ROWS_PER_SLICE), MAX_SLICES)
    if num_slices <= 1:
        return rows.withColumns({"_slice": F.lit(0), "_spans_cut": F.lit(False)})
    key = F.struct(*keys) if keys else F.lit(0)
    rows = rows.withColumn(
        "_sort_key", F.struct(key.alias("key"), F.struct(*order_by).alias("order"))
    )
    sort_key = F.col("_sort_key")
    boundaries = _sample_slice_boundaries(rows.select(sort_key), total, num_slices)

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    step_sizes = F.lit(
        [2**power for power in reversed(range(num_slices.bit_length() + 1))]
    )
    boundary_keys = [
        F.get(boundaries, F.col("_slice") + offset)["key"] for offset in (-1, 0)
    ]
    return (
        rows.withColumn("_slice", F.aggregate(step_sizes, F.lit(0), binary_search_step))
        .withColumn(
            "_spans_cut",
            key.eqNullSafe(boundary_keys[0]) | key.eqNullSafe(boundary_keys[1]),
        )
        .drop("_sort_key")
    )


def _sample_slice_boundaries(places: DataFrame, total: int, num_slices: int) -> Column:
    """Return a sorted literal array of about ``num_slices`` evenly spaced sort keys, and at most twice that many."""
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = places.sample(fraction=min(1.0, sample_size / total), seed=0).limit(
        2 * sample_size
    )
    sorted_keys = F.sort_array(F.collect_list("_sort_key"))
    boundaries = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    boundaries_json = sample.agg(F.to_json(boundaries, _LOSSLESS_JSON_OPTIONS)).first()[
        0
    ]
    return F.from_json(
        F.lit(boundaries_json),
        f"array<{places.schema[0].dataType.simpleString()}>",
        _LOSSLESS_JSON_OPTIONS,
    )
