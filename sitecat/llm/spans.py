"""Helpers for merging, measuring and removing spans: half-open word or byte ranges within a document."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.functions.columns import make_struct
from sitecat.llm.documents import ROW_KEY_COLUMNS

SPANS_TYPE = "array<struct<start:int,stop:int>>"


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning each document's ``ROW_KEY_COLUMNS`` and sorted ``spans``.

    Starts and stops are sorted separately; a merged span ends wherever the next start is greater than a stop.
    """
    grouped_df = spans_df.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    endpoints_df = grouped_df.select(
        *ROW_KEY_COLUMNS,
        F.sort_array("spans.start").alias("starts"),
        F.sort_array("spans.stop").alias("stops")
    )
    starts, stops = F.col("starts"), F.col("stops")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(stops, i - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: (i == F.size(stops) - 1) | (stop < F.get(starts, i + 1))
    )
    merged_spans = F.zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: make_struct(start=start, stop=stop),
    )
    return endpoints_df.select(*ROW_KEY_COLUMNS, merged_spans.alias("spans"))


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(position, size)`` to each gap before, between and after the sorted spans. Positions are 1-based."""
    gap_starts = F.array_prepend(spans["stop"], 0)
    gap_stops = F.array_append(spans["start"], length)
    return F.zip_with(
        gap_starts, gap_stops, lambda start, stop: func(start + 1, stop - start)
    )
