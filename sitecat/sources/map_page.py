"""Write markers as a static web map that scales to any number of sites.

Markers are sorted along a Z-order curve so that each file holds nearby markers. Each file is summarized by one
index entry with its bounding box and counts, and the entries are indexed recursively until few enough remain to
embed in the page. The browser loads only the files in the viewport, and shows the rest as clusters with a count.
A second index tree holds the filter choices, and a third their posting lists, which are loaded only when selected.
All data files are scripts, so the page can load them from local disk as well as from a web server.
"""

import json
import math
from collections.abc import Callable
from functools import partial
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.errors import MissingInputError
from sitecat.functions.numbers import clamp
from sitecat.operators.filter_index import build_filter_index
from sitecat.operators.openings import ALL_FILTER_COMBINATIONS
from sitecat.session import run_concurrently
from sitecat.sources import storage

ENTRIES_PER_FILE = 1_000

_Z_ORDER_BITS = 24
_CONTENT_PLACEHOLDER = "MAP_CONTENT"
# Only the CSV writer supports a custom file extension. JSON has no unescaped control characters, so nothing is quoted.
_SCRIPT_WRITE_OPTIONS = {
    "extension": "mjs",
    "sep": "\x01",
    "quote": "\x02",
    "lineSep": "\n",
}


def write_map_page(
    markers: DataFrame, view: dict, path: str, logo_url: str | None = None
) -> int:
    """Overwrite the directory at ``path`` with ``index.html`` and its data, and return the number of markers."""
    spark = markers.sparkSession
    marker_count = markers.count()
    if marker_count == 0:
        raise MissingInputError("there is no site to put on the map")
    # The page has no checkbox logic: each entry carries its visible site count for every filter combination.
    entries = markers.withColumn(
        "visible",
        F.array(
            *[
                combination.shows().cast("bigint")
                for combination in ALL_FILTER_COMBINATIONS
            ]
        ),
    )
    with storage.replacing(spark, path) as staging_path:
        index_writers = {
            "entries": partial(
                _write_index_tree,
                entries,
                staging_path,
                "markers",
                [_z_order_index()],
                _bounds_and_count_aggregates,
            ),
            "filters": partial(_write_filters, markers, marker_count, staging_path),
        }
        html = _render_page(
            {
                "view": view,
                "logoUrl": logo_url,
                **run_concurrently(spark, index_writers),
            }
        )
        storage.write_text(spark, f"{staging_path}/index.html", html)
    return marker_count


def _write_filters(markers: DataFrame, count: int, root: str) -> dict[str, list[dict]]:
    choices, posting_lists = build_filter_index(markers, count)
    index_writers = {
        "choices": partial(
            _write_index_tree,
            choices,
            root,
            "choices",
            [],
            lambda level: [F.count("*").alias("entries")],
        ),
        "lists": partial(
            _write_index_tree,
            posting_lists,
            root,
            "lists",
            [F.col("kind"), F.col("city")],
            _list_range_aggregates,
        ),
    }
    return run_concurrently(markers.sparkSession, index_writers)


def _z_order_index() -> Column:
    """Return the Z-order (Morton) index of an entry's coordinates, clamping out-of-range values."""

    def quantize(col_name: str, limit: int) -> Column:
        fraction = (clamp(F.col(col_name), -limit, limit) + limit) / (2 * limit)
        return F.floor(fraction * (2**_Z_ORDER_BITS - 1))

    def spread_bits(value: Column) -> Column:
        """Insert a zero between adjacent bits by parsing the binary digits as base 4."""
        return F.conv(F.bin(value), 4, 10).cast("bigint")

    return spread_bits(quantize("latitude", 90)) * 2 + spread_bits(
        quantize("longitude", 180)
    )


def _write_index_tree(
    entries: DataFrame,
    root: str,
    name: str,
    order: list[Column],
    summary: Callable[[int], list[Column]],
) -> list[dict]:
    """Write the entries to files, then each level of per-file summaries, and return the top-level summaries."""
    spark = entries.sparkSession
    level = 0
    count = entries.count()
    while level == 0 or count > ENTRIES_PER_FILE:
        level_dir = f"data/{name}-{level}"
        # The hash tiebreaker avoids skew by letting entries with the same position span several tasks and files.
        sort_keys = [*order, F.xxhash64(*entries.columns)]
        num_partitions = min(
            math.ceil(count / ENTRIES_PER_FILE),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        sorted_df = entries.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        jsonp_df = sorted_df.select(
            F.format_string("receive(%s);", F.to_json(F.struct("*")))
        )
        jsonp_df.write.option("maxRecordsPerFile", ENTRIES_PER_FILE).options(
            **_SCRIPT_WRITE_OPTIONS
        ).csv(f"{root}/{level_dir}")
        entry = F.from_json(
            F.regexp_extract("value", r"(?s)\((.*)\);", 1), entries.schema
        ).alias("entry")
        file_path = F.concat(F.lit(f"{level_dir}/"), "_metadata.file_name").alias(
            "holder"
        )
        written_df = (
            spark.read.text(f"{root}/{level_dir}")
            .select(file_path, entry)
            .select("holder", "entry.*")
        )
        summaries = written_df.groupBy(F.col("holder").alias("file")).agg(
            *summary(level)
        )
        entries = storage.materialize(summaries, "map-index")
        level, count = level + 1, entries.count()
    return [
        json.loads(row[0]) for row in entries.select(F.to_json(F.struct("*"))).collect()
    ]


def _list_range_aggregates(level: int) -> list[Column]:
    list_key = F.struct("kind", "city")
    return [
        *[F.min(list_key)[name].alias(name) for name in ("kind", "city")],
        F.max("last" if level else list_key).alias("last"),
    ]


def _sum_visible_counts() -> Column:
    return F.array(
        *[F.sum(F.col("visible")[i]) for i in range(len(ALL_FILTER_COMBINATIONS))]
    ).alias("visible")


def _bounds_and_count_aggregates(level: int) -> list[Column]:
    axis_by_edge = {
        "south": "latitude",
        "north": "latitude",
        "west": "longitude",
        "east": "longitude",
    }
    bounds = [
        (F.min if edge in ("south", "west") else F.max)(edge if level else axis).alias(
            edge
        )
        for edge, axis in axis_by_edge.items()
    ]
    medians = [
        F.percentile_approx(axis, 0.5).alias(axis) for axis in ("latitude", "longitude")
    ]
    return [*medians, *bounds, _sum_visible_counts()]


def _render_page(content: dict) -> str:
    # Escape '<' so that a site's text cannot close the enclosing script element.
    escaped_json = json.dumps(content, ensure_ascii=False).replace("<", "\\u003c")
    template = files(__package__).joinpath("map_page.html").read_text(encoding="utf-8")
    return template.replace(_CONTENT_PLACEHOLDER, escaped_json)
