"""Parse stored responses from the two geocoding providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.functions.columns import (
    evaluate_once,
    make_struct,
    with_column_no_pushdown,
)
from sitecat.functions.json_values import (
    as_number,
    as_string,
    is_json,
    get_json_token,
    parse_tokens,
)

PRIMARY = "primary"
SECONDARY = "secondary"

# Primary provider pricing: the free daily quota, and the price in USD of each additional request.
FREE_DAILY_REQUESTS = 200
REQUEST_PRICE_USD = 0.005

_BODY_SCHEMA = "struct<status: string, results: string, latitude: string, longitude: string, address: string>"


def _extract_location(body: Column) -> Column:
    """Extract a (latitude, longitude, label) struct from a parsed body, or null if any field is missing."""
    provider = F.col("provider")
    primary_location = make_struct(
        latitude=as_number(
            get_json_token(body["results"], "$[0].geometry.location.lat")
        ),
        longitude=as_number(
            get_json_token(body["results"], "$[0].geometry.location.lng")
        ),
        label=as_string(get_json_token(body["results"], "$[0].formatted_address")),
    )
    secondary_location = make_struct(
        latitude=as_number(body["latitude"]),
        longitude=as_number(body["longitude"]),
        label=as_string(body["address"]),
    )
    location = F.when(
        (provider == PRIMARY) & (as_string(body["status"]) == "OK"), primary_location
    ).when(provider == SECONDARY, secondary_location)

    def null_if_incomplete(result: Column) -> Column:
        return F.when(
            result["latitude"].isNotNull()
            & result["longitude"].isNotNull()
            & result["label"].isNotNull(),
            result,
        )

    return evaluate_once(location, null_if_incomplete)


def with_geocode_results(responses: DataFrame) -> DataFrame:
    """Add a ``usable`` flag to each response, plus ``latitude``, ``longitude`` and ``label`` for the usable ones."""
    body = parse_tokens(
        F.when(F.col("http_status") == 200, F.col("body")), _BODY_SCHEMA
    )
    parsed_df = with_column_no_pushdown(
        responses, "answer", evaluate_once(body, _extract_location)
    )
    return parsed_df.select(
        *responses.columns, F.col("answer").isNotNull().alias("usable"), "answer.*"
    )


def is_final_response() -> Column:
    """Return whether the response is definitive (including "not found"), so that retrying would not help."""
    body = F.col("body")
    status = as_string(parse_tokens(body, _BODY_SCHEMA)["status"])
    is_definitive = F.when(
        F.col("provider") == PRIMARY, status.isin("OK", "ZERO_RESULTS")
    ).otherwise(is_json(body))
    return F.coalesce((F.col("http_status") == 200) & is_definitive, F.lit(False))
