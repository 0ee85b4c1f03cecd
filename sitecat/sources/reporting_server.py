"""API client for the live reporting server, whose saved questions return the sites, shifts and offers."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.errors import ConfigurationError
from sitecat.functions.json_values import parse_json
from sitecat.sources.http import Request, Transport, fetch, with_retries, send

LOGIN_TIMEOUT_S = 10
QUERY_TIMEOUT_S = 30

# API endpoints for sessions, the catalog, question results, and checking read access.
SESSION_PATH = "/api/session"
CATALOG_PATH = "/api/card"
QUESTION_PATH = "/api/card/%d/query/json"
ACCESS_PATHS = ("/api/user/current", "/api/database", "/api/collection", CATALOG_PATH)
API_KEY_HEADER = "X-API-KEY"


@dataclass(frozen=True)
class ReportingServer:
    """Connection settings. Authentication uses ``api_key`` if set, otherwise the username and password.

    ``session_header`` is the name of the header that carries the session token. A request that times out,
    is throttled or returns a server error is retried after each delay in ``retry_pauses_s``.
    """

    url: str
    api_key: str | None = field(default=None, repr=False)
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    session_header: str | None = None
    connections: int = 4
    transport: Transport = send
    retry_pauses_s: tuple[float, ...] = (1, 5, 25)

    def __post_init__(self) -> None:
        if not self.url.startswith(("http://", "https://")):
            raise ConfigurationError("the reporting server needs an http or https URL")
        if not (
            self.api_key or (self.username and self.password and self.session_header)
        ):
            raise ConfigurationError(
                "the reporting server needs an API key, or a user, password and session header"
            )

    @classmethod
    def from_environment(cls, environ: Mapping[str, str]) -> "ReportingServer":
        names = ("url", "api_key", "username", "password", "session_header")
        return cls(
            **{
                name: environ.get(f"SITECAT_SERVER_{name.upper()}", "")
                for name in names
            }
        )

    @contextmanager
    def signed_in(self) -> Iterator["Connection"]:
        """Yield an authenticated connection. Results must be materialized before the context exits."""
        if self.api_key:
            yield Connection(self, {API_KEY_HEADER: self.api_key})
            return
        url = self.url.rstrip("/") + SESSION_PATH
        headers = {self.session_header: self._session_token(url)}
        try:
            yield Connection(self, headers)
        finally:
            self.transport(Request("DELETE", url, LOGIN_TIMEOUT_S, headers))

    def _session_token(self, url: str) -> str:
        credentials = json.dumps(
            {"username": self.username, "password": self.password}
        ).encode()
        response = self.transport(
            Request(
                "POST",
                url,
                LOGIN_TIMEOUT_S,
                {"Content-Type": "application/json"},
                credentials,
            )
        )
        if response.status != 200:
            raise ConfigurationError(
                f"the reporting server refused the login (status {response.status})"
            )
        try:
            return json.loads(response.body)["id"]
        except (ValueError, KeyError, TypeError):
            raise ConfigurationError(
                "the reporting server's reply to the login holds no session id"
            ) from None


@dataclass(frozen=True)
class Connection:
    server: ReportingServer
    headers: Mapping[str, str] = field(repr=False)

    def run_questions(self, questions: DataFrame) -> DataFrame:
        """Run each row's ``question_id`` on the server, sending the requests from the executors."""
        return self._fetch(
            questions.withColumn("path", F.format_string(QUESTION_PATH, "question_id")),
            "POST",
        )

    def catalog(self, spark: SparkSession) -> DataFrame:
        return parse_catalog_cards(self.get(spark, CATALOG_PATH))

    def get(self, spark: SparkSession, *paths: str) -> DataFrame:
        return self._fetch(
            spark.range(1).select(F.explode(F.lit(list(paths))).alias("path")), "GET"
        )

    def _fetch(self, df: DataFrame, method: str) -> DataFrame:
        base_url = self.server.url.rstrip("/")
        headers = dict(self.headers)

        def build_request(path: str) -> Request:
            return Request(method, base_url + path, QUERY_TIMEOUT_S, headers)

        transport = with_retries(self.server.transport, self.server.retry_pauses_s)
        return fetch(df, "path", build_request, transport, self.server.connections)


def parse_catalog_cards(responses: DataFrame) -> DataFrame:
    """Parse a catalog response into (card_no, card) rows. The card list may be nested under ``data``."""
    body = F.when(F.col("http_status") == 200, F.col("body"))
    cards = F.coalesce(
        parse_json(body, "array<string>"),
        parse_json(body, "struct<data: array<string>>")["data"],
    )
    exploded = responses.select(F.posexplode(cards).alias("index", "card"))
    return exploded.select((F.col("index") + 1).cast("bigint").alias("card_no"), "card")
