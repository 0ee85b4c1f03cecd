"""Check ingestion of server responses and site files against plain Python parsers."""

import json
import random

import pytest

from sitecat.plans import sites
from sitecat.sources import responses, site_files
from sitecat.sources.schemas import (
    FACILITIES,
    OFFERS,
    QUESTION_RESPONSES,
    SHIFTS,
    SITE_FILES,
)
from tests import brute_force
from tests.support import assert_rows, make_dataframe, load, read_csv


def test_only_strict_json_is_accepted(spark):
    outcomes = {
        '[{"id":NaN}]': "bad_json",
        '[{"id":1},]': "bad_json",
        '[{"id":"raw\ttab"}]': "bad_json",
        '[{"id":"\\q"}]': "bad_json",
        "[] []": "bad_json",
        "[],[]": "bad_json",
        "[] // a comment": "bad_json",
        '[{"nested":{"twice":1,"twice":2}}]': "record_list",
    }
    rows = [
        {"response_id": n, "http_status": 200, "body": body}
        for n, body in enumerate(outcomes)
    ]
    classified_df = responses.classify_responses(
        make_dataframe(spark, QUESTION_RESPONSES, rows)
    )
    assert_rows(
        classified_df.select("response_id", "outcome"), enumerate(outcomes.values())
    )


def test_parsing_fuzzed_bodies_matches_strict_parser(spark):
    # Generate synthetic corruption by inserting, replacing or deleting characters, using JSON syntax characters.
    rng = random.Random(1)
    valid_bodies = [
        r'[{"id" : 1, "skill":"a\"b\\", "x":{"k":[":", "\u00f1"]}}, {"status":"", "salary_min":-1.5e1}]',
        r'{"data":{"rows":[[1,"a\":"],["2",null]],"cols":[{"display_name":"Id"},{"display_name":"skill"}]}}',
    ]
    rows = []
    for response_id in range(4_000):
        body = rng.choice(valid_bodies)
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(["", *"\"\\:,[]{} 0e.'"])
                + body[offset + rng.randrange(2) :]
            )
        rows.append(
            {
                "response_id": response_id,
                "dataset": "offers",
                "http_status": 200,
                "body": body,
            }
        )
    responses_df = make_dataframe(spark, QUESTION_RESPONSES, rows)
    expected = [
        (row["response_id"], brute_force.classify_response(row)[0]) for row in rows
    ]
    assert_rows(
        responses.classify_responses(responses_df).select("response_id", "outcome"),
        expected,
    )
    assert_rows(
        responses.ingest(responses_df, OFFERS), brute_force.ingest(rows, OFFERS)
    )


def test_long_bodies_and_strings_are_not_truncated(spark):
    offers = [
        {"id": n, "job_description": '\\"ñ\n' * (100_000 if n == 0 else 1)}
        for n in range(5_000)
    ]
    rows = [
        {
            "response_id": 1,
            "dataset": "offers",
            "http_status": 200,
            "body": json.dumps(offers),
        }
    ]
    ingested_df = responses.ingest(
        make_dataframe(spark, QUESTION_RESPONSES, rows), OFFERS
    )
    assert_rows(ingested_df.select("id", "job_description"), offers)


def test_site_file_cells_match_reference(spark, any_sample):
    assert_rows(
        sites.read_site_files(spark, any_sample),
        brute_force.file_cells(load(any_sample, SITE_FILES)),
    )


def test_standardized_site_columns_match_reference(spark, any_sample):
    expected = brute_force.standardize_sites(load(any_sample, SITE_FILES))
    assert_rows(sites.standardize_site_files(spark, any_sample), expected)


def test_skipped_files_and_records_are_reported(spark, awkward, tmp_path, reported):
    expected = []
    for file in load(awkward, SITE_FILES):
        parsed, file_id = brute_force.parse_file_records(file), str(file["file_id"])
        if parsed is None:
            expected.append(
                (
                    file_id,
                    "",
                    "unknown_separator" if file["sep"] == "|" else "broken_quoting",
                )
            )
        else:
            overlong = [
                record_no
                for record_no, cells in enumerate(parsed)
                if len(cells) > len(parsed[0])
            ]
            expected += [
                (file_id, str(record_no), "overlong_record") for record_no in overlong
            ]
    sites.read_site_files(spark, awkward, output=str(tmp_path))
    assert_rows(read_csv(tmp_path / "site_file_problems"), expected)
    assert reported("read_site_files") == {"skipped_files_and_records": len(expected)}


def test_file_with_many_quotes_does_not_overflow_stack(spark):
    content = 'id,name\n0,"' + 'a""' * 200_000 + '"\n' + '1,"b"\n' * 50_000
    sites_df = site_files.standardize(
        make_dataframe(
            spark, SITE_FILES, [{"file_id": 1, "sep": ",", "content": content}]
        )
    )
    assert_rows(
        sites_df.groupBy("facility_name").count(), [('a"' * 200_000, 1), ("b", 50_000)]
    )
