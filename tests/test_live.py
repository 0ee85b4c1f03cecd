"""Tests for jobs that call external services, using fake HTTP transports.

All addresses, keys and passwords in this module are synthetic.
"""

import io
import json
import sys
import time
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from pathlib import Path
from urllib import error, request
from urllib.parse import unquote

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from sitecat.errors import MissingInputError, ConfigurationError
from sitecat.plans import catalog, geocoding, live
from sitecat.sources import http
from sitecat.sources.geocoders import Provider, providers_from_environment
from sitecat.sources.http import Reply, Request
from sitecat.sources.reporting_server import ReportingServer
from sitecat.sources.schemas import FACILITIES, GEOCODER_RESPONSES, QUESTIONS, SHIFTS
from tests.support import assert_rows, make_open_shift, write_tables, parse_utc

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeService:
    """Fake transport that returns canned responses by URL suffix and simulates a timeout for other URLs.

    Requests are logged to a file so that both Spark tasks and the test can access them.
    """

    log: Path
    replies: dict[str, object]

    def __call__(self, http_request: Request) -> Reply:
        url = unquote(http_request.url)
        with self.log.open("a") as log_file:
            log_file.write(
                json.dumps(
                    {
                        "method": http_request.method,
                        "url": url,
                        "at": time.time(),
                        **http_request.headers,
                    }
                )
                + "\n"
            )
        bodies = [body for suffix, body in self.replies.items() if url.endswith(suffix)]
        return Reply(200, json.dumps(bodies[0])) if bodies else Reply(None, None)

    def requests(self) -> list[dict]:
        return [json.loads(line) for line in self.log.read_text().splitlines()]


@pytest.fixture
def service(tmp_path) -> FakeService:
    responses = {
        "/api/session": {"id": "token"},
        "/api/card": {"data": [{"id": 1, "name": "Hospitals"}, None]},
        "/1/query/json": [{"id": 5}],
        "/2/query/json": [{"id": 6}],
    }
    return FakeService(tmp_path / "requests.log", responses)


def write_questions(directory: Path, **question_ids: list[int]) -> str:
    rows = [
        {"dataset": dataset, "question_id": n}
        for dataset, ids in question_ids.items()
        for n in ids
    ]
    return write_tables(directory, {QUESTIONS: rows})


def test_session_is_closed_when_extract_fails(spark, tmp_path, service):
    server = ReportingServer(
        "https://reports.example", None, "user", "secret", "X-Session", 1, service, ()
    )
    data_dir = write_questions(tmp_path, shifts=[1])
    with pytest.raises(MissingInputError):
        live.pull_live_extracts(spark, data_dir, server=server, output=data_dir)
    login_request, *session_requests = service.requests()
    assert (login_request["method"], session_requests[-1]["method"]) == (
        "POST",
        "DELETE",
    )
    assert all(entry["X-Session"] == "token" for entry in session_requests)
    assert not (tmp_path / "question_responses.parquet").exists()
    assert "secret" not in repr(server)


def test_access_check_reports_status_per_endpoint(spark, service):
    server = ReportingServer(
        "https://reports.example", api_key="key", transport=service, retry_pauses_s=()
    )
    access_df = live.check_server_access(spark, server=server)
    assert access_df.count() == 4
    assert_rows(access_df.filter("http_status = 200").select("path"), [("/api/card",)])


def test_rejects_invalid_configuration():
    with pytest.raises(ConfigurationError):
        ReportingServer.from_environment(
            {"SITECAT_SERVER_URL": "https://reports.example"}
        )
    with pytest.raises(ConfigurationError):
        providers_from_environment({})
    for reply in (Reply(401, "no"), Reply(200, "[]")):
        server = ReportingServer(
            "https://reports.example",
            None,
            "user",
            "wrong",
            "X",
            transport=lambda _, r=reply: r,
        )
        with pytest.raises(ConfigurationError), server.signed_in():
            pass


def test_providers_are_read_from_environment():
    url = "https://geo.example/?q={address}"
    env_vars = {
        "SITECAT_SECONDARY_GEOCODER_URL": url,
        "SITECAT_SECONDARY_GEOCODER_PAUSE_S": "1.5",
    }
    assert providers_from_environment(env_vars) == [
        Provider("secondary", url, pause_s=1.5)
    ]


@pytest.mark.parametrize(
    ("failure", "reply"),
    [
        (
            error.HTTPError(
                "https://geo.example", 403, "", None, io.BytesIO("ñ".encode())
            ),
            Reply(403, "ñ"),
        ),
        (TimeoutError(), Reply(None, None)),
    ],
)
def test_network_errors_are_returned_as_responses(monkeypatch, failure, reply):
    def raise_failure(*_, **__):
        raise failure

    monkeypatch.setattr(request, "urlopen", raise_failure)
    assert http.send(Request("GET", "https://geo.example", 1)) == reply


def stop_before_appending(writer: DataFrameWriter, mode: str | None) -> DataFrameWriter:
    if mode == "append":
        raise InterruptedError
    return writer


def test_geocoding_respects_quota_and_rate_limit_without_duplicate_requests(
    spark, tmp_path, monkeypatch
):
    addresses = ["Known", "Hopeless", "Quiet", "Busy & Co", "Later"]
    past_response = {
        "provider": "primary",
        "requested_at": parse_utc("2020-01-01"),
        "http_status": 200,
    }
    ok_body = {
        "status": "OK",
        "results": [
            {"formatted_address": "A", "geometry": {"location": {"lat": 40, "lng": -3}}}
        ],
    }
    tables = {
        FACILITIES: [
            {"id": n, "address": address} for n, address in enumerate(addresses)
        ],
        SHIFTS: [make_open_shift(3, "2030-01-01")],
        GEOCODER_RESPONSES: [
            past_response
            | {
                "response_id": 1,
                "query_text": "Known, Spain",
                "body": json.dumps(ok_body),
            },
            past_response
            | {"response_id": 2, "query_text": "Hopeless, Spain", "body": "{}"},
        ],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = f"{tmp_path}/out put"
    responses = {
        "one/Busy & Co, Spain": ok_body,
        "two/Quiet, Spain": [{"lat": "41.5", "lon": "2", "display_name": "B"}],
    }
    service = FakeService(tmp_path / "requests.log", responses)
    primary = Provider(
        "primary",
        "https://geo.example/one/{address}",
        daily_quota=2,
        pause_s=0.3,
        transport=service,
    )
    providers = [
        primary,
        replace(
            primary,
            name="secondary",
            url="https://geo.example/two/{address}",
            pause_s=0,
        ),
    ]

    # Interrupt the first run after it calls the primary provider, just before it appends the responses.
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "mode", stop_before_appending)
        live.geocode_live(spark, data_dir, providers=providers, output=output_dir)
    assert len(service.requests()) == 2
    responses_df = live.geocode_live(
        spark, data_dir, providers=providers, output=output_dir
    )
    assert live.geocode_live(
        spark, data_dir, providers=providers, output=output_dir
    ).isEmpty()

    request_log = service.requests()
    requested_paths = [
        entry["url"].removeprefix("https://geo.example/").removesuffix(", Spain")
        for entry in request_log
    ]
    assert sorted(requested_paths) == [
        "one/Busy & Co",
        "one/Quiet",
        "two/Hopeless",
        "two/Quiet",
    ]
    assert request_log[1]["at"] - request_log[0]["at"] >= 0.25
    assert_rows(responses_df.select("response_id"), [(3,), (4,), (5,), (6,)])
    usable_df = geocoding.parse_geocoder_responses(spark, output_dir).filter("usable")
    assert_rows(
        usable_df.select("provider", "latitude", "label"),
        [("primary", 40.0, "A"), ("secondary", 41.5, "B")],
    )


def test_responses_in_input_directory_count_once_against_quota(
    spark, tmp_path, service
):
    data_dir = write_tables(
        tmp_path, {FACILITIES: [{"id": n, "address": str(n)} for n in range(5)]}
    )
    for quota in (2, 3):
        provider = Provider(
            "primary",
            "https://geo.example/{address}",
            quota,
            pause_s=0,
            transport=service,
        )
        live.geocode_live(spark, data_dir, providers=[provider], output=data_dir)
    assert_rows(
        geocoding.parse_geocoder_responses(spark, data_dir).select("response_id"),
        [(1,), (2,), (3,)],
    )


def test_next_day_run_retries_only_transient_failures(spark, tmp_path, monkeypatch):
    class NextDayDatetime(datetime):
        @classmethod
        def now(cls, tz):
            return datetime.now(tz) + timedelta(days=1)

    ok_body = {
        "status": "OK",
        "results": [
            {"formatted_address": "A", "geometry": {"location": {"lat": 40, "lng": -3}}}
        ],
    }
    responses = {
        "/Found": ok_body,
        "/Nowhere": {"status": "ZERO_RESULTS"},
        "/Throttled": {"status": "OVER_QUERY_LIMIT"},
    }
    service = FakeService(tmp_path / "requests.log", responses)
    addresses = ["Found", "Nowhere", "Silent", "Throttled"]
    data_dir = write_tables(
        tmp_path,
        {
            FACILITIES: [
                {"id": n, "address": address} for n, address in enumerate(addresses)
            ]
        },
    )
    options = {
        "providers": [
            Provider(
                "primary", "https://geo.example/{address}", pause_s=0, transport=service
            )
        ]
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "mode", stop_before_appending)
        live.geocode_live(spark, data_dir, **options, output=data_dir, country="")
    monkeypatch.setattr(live, "datetime", NextDayDatetime)
    live.geocode_live(spark, data_dir, **options, output=data_dir, country="")
    requested_addresses = [
        entry["url"].rpartition("/")[2] for entry in service.requests()
    ]
    assert (sorted(requested_addresses[:4]), sorted(requested_addresses[4:])) == (
        addresses,
        ["Silent", "Throttled"],
    )
    assert_rows(
        geocoding.parse_geocoder_responses(spark, data_dir).select("response_id"),
        [(n,) for n in range(1, 7)],
    )
