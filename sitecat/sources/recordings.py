"""Replay recorded responses in place of the live jobs' HTTP requests.

A replay shows what a list of questions or a daily quota would yield, without credentials, latency or cost. Requests
are joined to the stored responses, so a recording can be any size. The latest response to a request is used, even
if it is an error. A request with no recorded response is treated like a timeout: null status and null body.
"""

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, last_per_key
from sitecat.sources.geocoder_responses import FREE_DAILY_REQUESTS, PRIMARY, SECONDARY
from sitecat.sources.geocoders import env_var_prefix
from sitecat.sources.schemas import (
    GEOCODER_RESPONSES,
    QUESTION_CARDS,
    QUESTION_RESPONSES,
)
from sitecat.sources.tables import InputSource, read_optional, read_table


@dataclass(frozen=True)
class RecordedServer:
    """A reporting server replayed from the ``question_responses`` and ``question_cards`` tables in ``recording``.

    A pull records the ``question_id`` of each response. If that column is missing, ``response_id`` is used instead.
    """

    recording: InputSource

    def signed_in(self) -> AbstractContextManager["RecordedServer"]:
        return nullcontext(self)

    def run_questions(self, questions: DataFrame) -> DataFrame:
        """Join each ``question_id`` to its latest response, keeping the recorded timestamp to reflect data age."""
        recorded_df = read_table(
            questions.sparkSession, self.recording, QUESTION_RESPONSES, extras=True
        )
        question_id = F.col(
            "question_id" if "question_id" in recorded_df.columns else "response_id"
        ).alias("question_id")
        # Select the latest IDs first so that the response bodies are shuffled once instead of twice.
        latest_response_id = F.max_by(
            "response_id", F.struct("fetched_at", "response_id")
        )
        latest_ids = recorded_df.groupBy(question_id).agg(
            latest_response_id.alias("_id")
        )
        bodies = recorded_df.select(
            F.col("response_id").alias("_id"), "fetched_at", "http_status", "body"
        )
        responses = skew_safe_join(
            skew_safe_join(questions, latest_ids, "question_id"), bodies, "_id"
        )
        return responses.withColumn(
            "sent_at", F.coalesce("fetched_at", F.current_timestamp())
        ).drop("_id", "fetched_at")

    def catalog(self, spark: SparkSession) -> DataFrame:
        return read_optional(spark, self.recording, QUESTION_CARDS)


@dataclass(frozen=True)
class RecordedProvider:
    """A geocoding provider replayed from its rows of the ``geocoder_responses`` table in ``recording``."""

    name: str
    recording: InputSource
    daily_quota: int = FREE_DAILY_REQUESTS

    def ask(self, requests: DataFrame, journal_uri: str) -> DataFrame:
        """Replay responses to requests (response_id, query_text), timestamped now so they count against today's quota.

        Repeating a replayed request costs nothing, so nothing is written to the journal.
        """
        recorded_df = read_table(
            requests.sparkSession, self.recording, GEOCODER_RESPONSES
        )
        provider_df = recorded_df.filter(F.col("provider") == self.name)
        latest_df = last_per_key(
            provider_df, "query_text", ["requested_at", "response_id"]
        )
        joined_df = skew_safe_join(
            requests,
            latest_df.select("query_text", "http_status", "body"),
            "query_text",
        )
        responses = joined_df.withColumns(
            {"provider": F.lit(self.name), "requested_at": F.current_timestamp()}
        )
        return responses.select(*GEOCODER_RESPONSES.columns)


def recorded_providers(
    recording: InputSource, variables: Mapping[str, str]
) -> list[RecordedProvider]:
    """Return both recorded providers, primary first, with the same daily quotas as the live providers."""
    quotas = {
        name: variables.get(env_var_prefix(name) + "DAILY_QUOTA")
        for name in (PRIMARY, SECONDARY)
    }
    return [
        RecordedProvider(name, recording, int(quota or FREE_DAILY_REQUESTS))
        for name, quota in quotas.items()
    ]
