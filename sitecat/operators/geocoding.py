"""Geocode site addresses from stored provider responses and schedule the outstanding requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.algorithms.ordering import add_row_numbers
from sitecat.errors import ConfigurationError
from sitecat.functions.columns import make_struct
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox, distance_m
from sitecat.functions.numbers import floor_div
from sitecat.functions.text import null_if_empty, or_default
from sitecat.functions.times import utc_day
from sitecat.operators.changes import get_latest_changes
from sitecat.operators.corrections import filter_uncorrected
from sitecat.operators.lookups import with_city_centre
from sitecat.operators.openings import with_shift_total
from sitecat.sources.geocoder_responses import (
    FREE_DAILY_REQUESTS,
    PRIMARY,
    REQUEST_PRICE_USD,
    with_geocode_results,
)

COUNTRY = "Spain"
CITY_LOOKUP = "city lookup"
UNRESOLVED = "unresolved"
SUSPECT_MOVE_M = 1_000


def requests(
    sites: DataFrame, corrections: DataFrame, country: str = COUNTRY
) -> DataFrame:
    """Return the sites without a manual correction, adding the ``query_text`` to send to a provider."""
    address_parts = [
        null_if_empty(part)
        for part in (F.col("address"), F.col("address_city"), F.lit(country))
    ]
    return filter_uncorrected(sites, corrections).withColumn(
        "query_text", F.concat_ws(", ", *address_parts)
    )


def best_response() -> Column:
    """Return an aggregate over parsed responses that picks the latest usable one, preferring the primary provider."""
    sort_key = F.struct(F.col("provider") == PRIMARY, "requested_at", "response_id")
    result = F.struct("response_id", "provider", "latitude", "longitude", "label")
    return F.max_by(result, F.when(F.col("usable"), sort_key))


def get_resolved_queries(responses: DataFrame) -> DataFrame:
    """Return the distinct ``query_text`` values that have a usable response."""
    return (
        with_geocode_results(responses).filter("usable").select("query_text").distinct()
    )


def resolve_coordinates(
    site_queries: DataFrame, responses: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Add ``source``, ``latitude``, ``longitude`` and ``label`` from the best response or else the city centroid."""
    best_results = (
        with_geocode_results(responses)
        .filter("usable")
        .groupBy("query_text")
        .agg(best_response().alias("answer"))
    )
    result = F.col("answer")
    centroid = F.col("centre")
    city = F.col("address_city")
    joined = skew_safe_join(site_queries, best_results, "query_text")
    resolved_columns = {
        "source": F.coalesce(
            result["provider"],
            F.when(centroid.isNotNull(), CITY_LOOKUP),
            F.lit(UNRESOLVED),
        ),
        "latitude": F.coalesce(result["latitude"], centroid["lat"]),
        "longitude": F.coalesce(result["longitude"], centroid["lon"]),
        "label": F.coalesce(result["label"], F.when(centroid.isNotNull(), city)),
    }
    with_fallback = with_city_centre(joined, centroids, F.when(result.isNull(), city))
    return with_fallback.withColumns(resolved_columns).drop("answer", "centre")


def compute_displacement(
    geocoded_sites: DataFrame,
    bbox: BoundingBox = SPAIN_BOUNDS,
    threshold_m: int = SUSPECT_MOVE_M,
) -> DataFrame:
    """Compute the distance from each resolved site's stored ``lat`` and ``lon`` to its geocoded coordinates."""
    displacement_m = distance_m(
        F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")
    )
    outside_bbox = ~bbox.holds("latitude", "longitude")
    return (
        geocoded_sites.filter(F.col("source") != UNRESOLVED)
        .select(
            "id",
            "source",
            displacement_m.alias("moved_m"),
            outside_bbox.alias("leaves_box"),
        )
        .withColumn("suspect", (F.col("moved_m") > threshold_m) | F.col("leaves_box"))
    )


def find_unresolved_addresses(
    site_queries: DataFrame, responses: DataFrame, available_shifts: DataFrame
) -> DataFrame:
    """Return each address without a usable response, with its site and shift counts and a ``priority`` sort key."""
    addresses = (
        with_shift_total(site_queries, available_shifts)
        .groupBy("query_text")
        .agg(
            F.count("*").alias("sites"),
            F.sum("available_shifts").alias("available_shifts"),
            F.min("id").alias("first_id"),
        )
    )
    priority = make_struct(
        busier=-F.col("available_shifts"), first_id=F.col("first_id")
    )
    unresolved = addresses.join(get_resolved_queries(responses), "query_text", "anti")
    return unresolved.withColumn("priority", priority).drop("first_id")


def schedule_requests(
    addresses: DataFrame,
    daily_quota: int = FREE_DAILY_REQUESTS,
    at_most: int | None = None,
) -> DataFrame:
    """Number unresolved addresses by priority and assign them to daily batches of ``daily_quota``.

    ``at_most`` is a known upper bound on the number of input addresses.
    """
    if daily_quota < 1:
        raise ConfigurationError("the daily quota must be at least 1")
    numbered = add_row_numbers(
        addresses, [], ["priority"], "request_no", largest_group=at_most
    )
    return numbered.withColumn(
        "day_no", floor_div(F.col("request_no") - 1, daily_quota) + 1
    ).drop("priority")


def find_sites_to_regeocode(
    sites: DataFrame,
    changes: DataFrame,
    corrections: DataFrame,
    responses: DataFrame,
    country: str = COUNTRY,
) -> DataFrame:
    """Return the sites whose latest change results in a new or different geocoding query."""
    current_sites = get_latest_changes(
        changes, "name", "address", "address_city"
    ).filter(~F.col("is_deleted"))
    new_queries = requests(current_sites, corrections, country).select(
        "id", "query_text"
    )
    affected_sites = sites.join(changes.select("id").distinct(), "id", "semi")
    old_queries = requests(affected_sites, corrections, country).select(
        "id", F.col("query_text").alias("old_query_text")
    )
    old_query_text = F.col("old_query_text")
    changed_queries = new_queries.join(old_queries, "id", "left").filter(
        ~old_query_text.eqNullSafe(F.col("query_text"))
    )
    return skew_safe_join(
        changed_queries,
        get_resolved_queries(responses).withColumn("answered", F.lit(True)),
        "query_text",
    ).select(
        "id",
        F.when(old_query_text.isNull(), "new").otherwise("moved").alias("reason"),
        "query_text",
        old_query_text,
        or_default("answered", False).alias("answered"),
    )


def compute_daily_usage(
    responses: DataFrame,
    free_requests: int = FREE_DAILY_REQUESTS,
    price_usd: float = REQUEST_PRICE_USD,
) -> DataFrame:
    """Aggregate requests, distinct addresses, usable responses, redundant requests and cost by provider and UTC day."""
    dated_responses = responses.withColumn("request_day", utc_day("requested_at"))
    keys = ["provider", "query_text", "request_day"]
    # Pre-aggregate to one row per provider, address and day, regardless of how often the address was requested.
    per_address = (
        with_geocode_results(dated_responses)
        .groupBy(*keys)
        .agg(
            F.count_if("usable").alias("usable"),
            F.min(F.when(F.col("usable"), F.col("requested_at"))).alias("answered_at"),
            F.min("response_id").alias("first_response"),
        )
        .withColumn(
            "answered_at",
            F.min("answered_at").over(Window.partitionBy("provider", "query_text")),
        )
    )
    is_first_response = F.col("response_id") == F.col("first_response")
    billable_requests = F.when(
        F.col("provider") == PRIMARY,
        F.greatest(F.col("requests") - free_requests, F.lit(0)),
    )
    return (
        skew_safe_join(
            dated_responses.select(*keys, "response_id", "requested_at"),
            per_address,
            keys,
            "inner",
        )
        .groupBy("provider", "request_day")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_first_response).alias("addresses"),
            F.sum(F.when(is_first_response, F.col("usable"))).alias("usable"),
            F.count_if(F.col("answered_at") < F.col("requested_at")).alias("needless"),
        )
        .withColumn("cost_usd", or_default(billable_requests, 0) * price_usd)
    )
