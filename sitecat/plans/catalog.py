"""Jobs that list the reporting server's saved questions and find those that return site data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.reporting import log_metrics
from sitecat.sources import cards, storage
from sitecat.sources.delimited import write_delimited
from sitecat.sources.schemas import QUESTION_CARDS
from sitecat.sources.tables import InputSource, read_table


def flatten_question_cards(spark: SparkSession, data: InputSource) -> DataFrame:
    """Flatten the full catalogue of saved questions into a table."""
    return cards.flatten(read_table(spark, data, QUESTION_CARDS))


def search_question_cards(
    spark: SparkSession,
    data: InputSource,
    *,
    keywords: Sequence[str] = cards.SITE_KEYWORDS,
) -> DataFrame:
    """Find the saved questions whose name contains a keyword."""
    return cards.search_cards(read_table(spark, data, QUESTION_CARDS), keywords)


def export_question_catalog(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    limit: int = cards.DEFAULT_LISTING_LIMIT,
    keywords: Sequence[str] = cards.SITE_KEYWORDS,
) -> DataFrame:
    """Export the first page of the catalogue and return it with site-related questions flagged."""
    entries = storage.materialize(
        cards.list_cards(read_table(spark, data, QUESTION_CARDS), limit, keywords),
        "cards",
    )
    summary = entries.agg(
        F.count_if("readable").alias("listed"),
        F.count_if("about_sites").alias("about_sites"),
        F.sort_array(
            F.collect_list(F.when(~F.col("readable"), F.col("card_no")))
        ).alias("skipped"),
    ).first()
    log_metrics("export_question_catalog", **summary.asDict())
    valid_entries = entries.filter("readable").drop("readable")
    if summary.listed:
        path = f"{storage.resolve_output_folder(spark, output)}/available_questions"
        write_delimited(
            valid_entries.sortWithinPartitions("card_no").select(
                *cards.LISTING_COLUMNS
            ),
            path,
        )
    return valid_entries
