"""Tests for live jobs replayed from recorded responses. All addresses, keys and responses are synthetic."""

import json
import sys

import pytest
from pyspark import cloudpickle

from sitecat import cli
from sitecat.plans import geocoding, live
from sitecat.sources.geocoder_responses import with_geocode_results
from sitecat.sources.http import Request
from sitecat.sources.recordings import RecordedProvider
from sitecat.sources.schemas import (
    FACILITIES,
    GEOCODER_RESPONSES,
    QUESTION_RESPONSES,
    QUESTIONS,
)
from tests.support import assert_rows, load, records, write_tables, parse_utc

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GEOCODE_OK_RESPONSE = {
    "status": "OK",
    "results": [
        {"formatted_address": "A", "geometry": {"location": {"lat": 40, "lng": -3}}}
    ],
}


def make_site_questions(*question_ids: int | None) -> dict:
    return {
        QUESTIONS: [
            {"dataset": "facilities", "question_id": question_id}
            for question_id in question_ids
        ]
    }


def test_cli_replays_latest_responses_within_quota(spark, tmp_path, monkeypatch):
    def make_response(
        response_id: int,
        address: str,
        request_date: str,
        body: object,
        provider: str = "primary",
    ) -> dict:
        request_fields = {
            "response_id": response_id,
            "provider": provider,
            "query_text": f"{address}, Spain",
        }
        return request_fields | {
            "requested_at": parse_utc(request_date),
            "http_status": 200,
            "body": json.dumps(body),
        }

    secondary_body = {"latitude": 41.5, "longitude": 2, "address": "B"}
    zero_results_body = {"status": "ZERO_RESULTS"}
    responses = [
        make_response(1, "Late", "2025-01-02", GEOCODE_OK_RESPONSE),
        make_response(2, "Late", "2025-01-01", zero_results_body),
        make_response(3, "Tied", "2025-01-01", GEOCODE_OK_RESPONSE),
        make_response(4, "Tied", "2025-01-01", zero_results_body),
        make_response(5, "Tied", "2025-01-01", secondary_body, "secondary"),
        make_response(6, "Beyond", "2025-01-01", GEOCODE_OK_RESPONSE),
    ]
    sites = [
        {"id": site_id, "address": address}
        for site_id, address in enumerate(["Late", "Tied", "Beyond"])
    ]
    data_dir = write_tables(tmp_path / "in", {FACILITIES: sites})
    recording_dir = write_tables(
        tmp_path / "recording", {GEOCODER_RESPONSES: responses}
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setenv("SITECAT_PRIMARY_GEOCODER_DAILY_QUOTA", "2")
    for _ in range(2):
        assert (
            cli.main(
                [
                    "geocode_live",
                    "--data",
                    data_dir,
                    "--replay",
                    recording_dir,
                    "--output",
                    data_dir,
                ]
            )
            == 0
        )
    stored_df = spark.read.parquet(f"{data_dir}/geocoder_responses.parquet")
    expected = [
        (1, "primary", "Late, Spain", json.dumps(GEOCODE_OK_RESPONSE)),
        (2, "primary", "Tied, Spain", json.dumps(zero_results_body)),
        (3, "secondary", "Tied, Spain", json.dumps(secondary_body)),
        (4, "secondary", "Beyond, Spain", None),
    ]
    assert_rows(
        stored_df.select("response_id", "provider", "query_text", "body"), expected
    )


def get_completed_addresses(provider: str, data_dir: str) -> set[str]:
    """Return the addresses that have a final response from the provider, even if the result is unusable."""

    def is_final_response(response: dict) -> bool:
        try:
            body = json.loads(response["body"])
            return provider == "secondary" or body["status"] in ("OK", "ZERO_RESULTS")
        except (KeyError, TypeError, ValueError):
            return False

    provider_rows = [
        row for row in load(data_dir, GEOCODER_RESPONSES) if row["provider"] == provider
    ]
    return {
        row["query_text"]
        for row in provider_rows
        if row["http_status"] == 200 and is_final_response(row)
    }


def test_pending_addresses_are_sent_to_providers_in_fallback_order(
    spark, sample, tmp_path
):
    providers = [
        RecordedProvider(name, sample, daily_quota=10**6)
        for name in ("primary", "secondary")
    ]
    responses = records(
        with_geocode_results(
            live.geocode_live(spark, sample, providers=providers, output=str(tmp_path))
        )
    )
    primary_rows, secondary_rows = (
        [row for row in responses if row["provider"] == provider.name]
        for provider in providers
    )
    planned = {
        row["query_text"]
        for row in records(geocoding.plan_geocoding_quota(spark, sample))
    }
    assert sorted(row["query_text"] for row in primary_rows) == sorted(
        planned - get_completed_addresses("primary", sample)
    )
    failed = {row["query_text"] for row in primary_rows if not row["usable"]}
    unresolved = failed | planned & get_completed_addresses("primary", sample)
    assert sorted(row["query_text"] for row in secondary_rows) == sorted(
        unresolved - get_completed_addresses("secondary", sample)
    )
