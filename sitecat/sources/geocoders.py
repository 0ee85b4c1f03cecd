"""Rate-limited clients for the live geocoding providers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.errors import ConfigurationError
from sitecat.functions.columns import make_struct
from sitecat.functions.json_values import parse_json
from sitecat.functions.numbers import parse_decimal
from sitecat.sources.geocoder_responses import FREE_DAILY_REQUESTS, PRIMARY, SECONDARY
from sitecat.sources.http import Request, Transport, fetch, send

ADDRESS_PLACEHOLDER = "{address}"


@dataclass(frozen=True)
class Provider:
    """A geocoding service. ``url`` is the full URL template, including the API key and an ``{address}`` placeholder."""

    name: str
    url: str = field(repr=False)
    daily_quota: int = FREE_DAILY_REQUESTS
    pause_s: float = 0.1
    timeout_s: float = 10
    connections: int = 1
    transport: Transport = send

    def __post_init__(self) -> None:
        if self.name not in (PRIMARY, SECONDARY):
            raise ConfigurationError(f"a provider is either {PRIMARY} or {SECONDARY}")
        if ADDRESS_PLACEHOLDER not in self.url or not self.url.startswith(
            ("http://", "https://")
        ):
            raise ConfigurationError(
                f"the {self.name} provider needs an http or https URL with {ADDRESS_PLACEHOLDER}"
            )

    def ask(self, requests: DataFrame, journal_uri: str) -> DataFrame:
        """Fetch a response for each request (response_id, query_text), reusing responses already in the journal."""
        url, timeout_s = self.url, self.timeout_s

        def build_request(address: str) -> Request:
            request_url = url.replace(ADDRESS_PLACEHOLDER, quote(address, safe=""))
            return Request("GET", request_url, timeout_s, {"User-Agent": "sitecat"})

        responses = fetch(
            requests,
            "query_text",
            build_request,
            self.transport,
            self.connections,
            self.pause_s,
            journal_uri,
        )
        return to_geocoder_responses(responses, self.name)


def to_geocoder_responses(raw_responses: DataFrame, provider: str) -> DataFrame:
    """Convert a provider's raw responses, keyed by ``response_id``, to the stored response schema."""
    body = (
        _normalize_first_result(F.col("body"))
        if provider == SECONDARY
        else F.col("body")
    )
    return raw_responses.select(
        "response_id",
        F.lit(provider).alias("provider"),
        "query_text",
        F.col("sent_at").alias("requested_at"),
        "http_status",
        body.alias("body"),
    )


def env_var_prefix(provider: str) -> str:
    return f"SITECAT_{provider.upper()}_GEOCODER_"


def providers_from_environment(variables: Mapping[str, str]) -> list[Provider]:
    """Return the providers that have a URL configured, primary first."""
    providers = []
    for name in (PRIMARY, SECONDARY):
        prefix = env_var_prefix(name)
        if variables.get(prefix + "URL"):
            parsers = {"daily_quota": int, "pause_s": float, "connections": int}
            overrides = {
                key: parse(value)
                for key, parse in parsers.items()
                if (value := variables.get(prefix + key.upper()))
            }
            providers.append(Provider(name, variables[prefix + "URL"], **overrides))
    if not providers:
        raise ConfigurationError(
            "set SITECAT_PRIMARY_GEOCODER_URL or SITECAT_SECONDARY_GEOCODER_URL"
        )
    return providers


def _normalize_first_result(body: Column) -> Column:
    """Convert the first result in an open geocoder's result array to the secondary provider's standard format."""
    results = parse_json(
        body, "array<struct<lat: string, lon: string, display_name: string>>"
    )
    first_result = F.get(results, 0)
    latitude = parse_decimal(first_result["lat"])
    longitude = parse_decimal(first_result["lon"])
    normalized = make_struct(
        latitude=latitude, longitude=longitude, address=first_result["display_name"]
    )
    return (
        F.when(results.isNull(), body)
        .when(first_result.isNull(), "null")
        .otherwise(F.to_json(normalized))
    )
