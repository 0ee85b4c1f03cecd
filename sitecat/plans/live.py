"""The two ingestion jobs that call external services: the reporting server and the geocoding providers.

Both only store raw responses. All other jobs work from those, so they can be rerun without further API calls.
Either job can run against recorded responses instead of the live service.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.algorithms.ordering import add_row_numbers
from sitecat.defaults import PULL_TIME
from sitecat.errors import MissingInputError, ConfigurationError
from sitecat.functions.text import or_default
from sitecat.functions.times import utc_day
from sitecat.operators import geocoding
from sitecat.plans.openings import read_available_shifts
from sitecat.reporting import log_metrics
from sitecat.sources import storage
from sitecat.sources.geocoder_responses import is_final_response
from sitecat.sources.geocoders import Provider, to_geocoder_responses
from sitecat.sources.http import read_journal
from sitecat.sources.recordings import RecordedProvider, RecordedServer
from sitecat.sources.reporting_server import ACCESS_PATHS, ReportingServer
from sitecat.sources.responses import classify_responses
from sitecat.sources.schemas import (
    CORRECTIONS,
    FACILITIES,
    GEOCODER_RESPONSES,
    QUESTION_CARDS,
    QUESTION_RESPONSES,
    QUESTIONS,
)
from sitecat.sources.tables import (
    InputSource,
    empty_frame,
    find_table_path,
    read_optional,
    read_path,
    read_table,
)

Server = ReportingServer | RecordedServer
Geocoder = Provider | RecordedProvider


def check_server_access(spark: SparkSession, *, server: ReportingServer) -> DataFrame:
    """Check which of the reporting server's API endpoints the credentials can read."""
    with server.signed_in() as connection:
        responses = connection.get(spark, *ACCESS_PATHS)
        return storage.materialize(
            responses.select("path", "http_status", F.length("body").alias("length")),
            "access",
        )


def pull(
    questions: DataFrame, server: Server, output_dir: str, allow_gaps: bool = False
) -> DataFrame:
    """Run ``questions`` (dataset, question_id), store the responses and the catalogue, and return the outcomes.

    A dataset too large for one response is split across several questions, which executors fetch in
    parallel. If any facilities question gets no usable response, or no sites are returned, the pull fails and
    leaves the previous output intact. With ``allow_gaps``, partial results are accepted if they contain a site.
    """
    spark = questions.sparkSession
    numbered_questions = add_row_numbers(
        questions.distinct(), [], ["question_id", "dataset"], "response_id"
    )
    with server.signed_in() as connection:
        responses = connection.run_questions(numbered_questions).withColumnRenamed(
            "sent_at", "fetched_at"
        )
        cards = storage.materialize(connection.catalog(spark), "cards")
        with storage.replacing(
            spark, f"{output_dir}/{QUESTION_RESPONSES.name}.parquet"
        ) as staging_path:
            responses.select(*QUESTION_RESPONSES.columns, "question_id").write.parquet(
                staging_path
            )
            outcomes = storage.materialize(
                classify_responses(spark.read.parquet(staging_path)), "outcomes"
            )
            site_outcomes = outcomes.filter(F.col("dataset") == FACILITIES.name)
            failed_count, site_count = site_outcomes.agg(
                F.count_if(F.col("record_count").isNull()), F.sum("record_count")
            ).first()
            if failed_count and not allow_gaps:
                raise MissingInputError(
                    f"{failed_count} of the questions for sites got no usable reply"
                )
            if not site_count:
                raise MissingInputError("the reporting server returned no site")
    card_count = cards.count()
    if card_count:
        storage.write_parquet(cards, f"{output_dir}/{QUESTION_CARDS.name}.parquet")
    log_metrics(
        "pull_live_extracts",
        cards=card_count,
        **dict(outcomes.groupBy("outcome").count().collect()),
    )
    return outcomes


def pull_live_extracts(
    spark: SparkSession,
    data: InputSource,
    *,
    server: Server,
    output: str,
    allow_gaps: bool = False,
) -> DataFrame:
    """Pull the catalogue and the questions listed in the ``questions`` table from the reporting server.

    The pull fails if a facilities question gets no usable response, unless ``allow_gaps`` is set.
    """
    return pull(read_table(spark, data, QUESTIONS), server, output, allow_gaps)


def geocode_live(
    spark: SparkSession,
    data: InputSource,
    *,
    providers: Sequence[Geocoder],
    output: str,
    now: datetime = PULL_TIME,
    country: str = geocoding.COUNTRY,
) -> DataFrame:
    """Geocode unresolved addresses with each provider in turn, most available shifts first, within today's quotas.

    New responses are returned and appended to ``geocoder_responses.parquet`` in ``output``, which may be the
    input directory. Responses from interrupted runs are recovered first. An address is retried with the same
    provider only on a later day, and only if that provider has not returned a final response.
    """
    today = datetime.now(UTC).date()
    sites = read_table(spark, data, FACILITIES)
    manual_corrections = read_optional(spark, data, CORRECTIONS)
    requests = geocoding.requests(sites, manual_corrections, country)
    available_shifts = read_available_shifts(spark, data, now)
    store = f"{output}/{GEOCODER_RESPONSES.name}.parquet"
    known = _read_known_responses(spark, data, store)
    new_responses = empty_frame(spark, GEOCODER_RESPONSES.schema)
    for provider in providers:
        new_responses = new_responses.union(
            _recover_journaled_responses(
                provider, known.union(new_responses), output, store
            )
        )
    unresolved = storage.materialize(
        geocoding.find_unresolved_addresses(requests, known, available_shifts),
        "unanswered",
    )
    for provider in providers:
        still_unresolved = unresolved.join(
            geocoding.get_resolved_queries(new_responses), "query_text", "anti"
        )
        journal_path = f"{output}/_journal/{provider.name}/{uuid4().hex}"
        provider_responses = _fetch_within_quota(
            provider, still_unresolved, known.union(new_responses), today, journal_path
        )
        provider_responses.write.mode("append").parquet(store)
        storage.write_text(spark, f"{journal_path}/{storage.SUCCESS_MARKER}", "")
        log_metrics(
            f"geocode_live {provider.name}", requests=provider_responses.count()
        )
        new_responses = new_responses.union(provider_responses)
    return new_responses


def _read_known_responses(
    spark: SparkSession, data: InputSource, store: str
) -> DataFrame:
    """Union the responses in ``data`` and ``store``, reading them only once if both point to the same path."""
    input_path = find_table_path(spark, data, GEOCODER_RESPONSES)
    known = read_optional(spark, data, GEOCODER_RESPONSES)
    if not storage.exists(spark, store):
        return known
    if storage.file_size(spark, store) is not None:
        raise ConfigurationError(
            f"responses cannot be appended to the single file {store}"
        )
    if input_path and storage.to_uri(spark, input_path) == storage.to_uri(spark, store):
        return known
    return known.union(read_path(spark, store, GEOCODER_RESPONSES))


def _recover_journaled_responses(
    provider: Geocoder, known: DataFrame, output: str, store: str
) -> DataFrame:
    """Append responses that interrupted runs journaled but never stored to ``store``, and return them."""
    spark = known.sparkSession
    journal_paths = storage.glob(spark, f"{output}/_journal/{provider.name}/*")
    uncommitted_paths = [
        journal_path
        for journal_path in journal_paths
        if not storage.is_write_complete(spark, journal_path)
    ]
    if not uncommitted_paths:
        return empty_frame(spark, GEOCODER_RESPONSES.schema)
    provider_responses = known.filter(F.col("provider") == provider.name)
    stored_keys = provider_responses.select(
        "query_text", F.col("requested_at").alias("sent_at")
    )
    journaled = read_journal(spark, uncommitted_paths).withColumnRenamed(
        "subject", "query_text"
    )
    missing = add_row_numbers(
        journaled.join(stored_keys, stored_keys.columns, "anti"),
        [],
        ["sent_at", "query_text"],
        "place",
    )
    max_response_id = known.agg(or_default(F.max("response_id"), 0)).scalar()
    missing_with_ids = missing.withColumn(
        "response_id", F.col("place") + max_response_id
    )
    recovered = storage.materialize(
        to_geocoder_responses(missing_with_ids, provider.name), "recovered"
    )
    recovered.write.mode("append").parquet(store)
    for journal_path in uncommitted_paths:
        storage.write_text(spark, f"{journal_path}/{storage.SUCCESS_MARKER}", "")
    return recovered


def _fetch_within_quota(
    provider: Geocoder,
    unresolved: DataFrame,
    known: DataFrame,
    today: date,
    journal_path: str,
) -> DataFrame:
    """Send requests up to the provider's remaining daily quota, with response IDs continuing from ``known``."""
    spark = unresolved.sparkSession
    is_from_provider = F.col("provider") == provider.name
    request_day = utc_day("requested_at")
    used_quota, max_response_id = known.agg(
        F.count_if(is_from_provider & (request_day >= today)),
        or_default(F.max("response_id"), 0),
    ).first()
    remaining_quota = provider.daily_quota - used_quota
    attempts_by_query = known.filter(is_from_provider).groupBy("query_text")
    attempt_summary = attempts_by_query.agg(
        F.max(request_day).alias("last_tried"),
        F.max(is_final_response()).alias("settled"),
    )
    is_retryable = (F.col("last_tried") < today) & ~F.col("settled")
    eligible = unresolved.join(attempt_summary, "query_text", "left").filter(
        or_default(is_retryable, True)
    )
    # Prioritize addresses with no previous attempt, so repeated failures do not exhaust the quota every day.
    batch = add_row_numbers(eligible, [], ["last_tried", "priority"], "place").filter(
        F.col("place") <= remaining_quota
    )
    requests = batch.select(
        (F.col("place") + max_response_id).alias("response_id"), "query_text"
    )
    return storage.materialize(
        provider.ask(requests, storage.to_uri(spark, journal_path)), "replies"
    )
