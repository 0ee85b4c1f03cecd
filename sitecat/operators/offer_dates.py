"""Parse an offer's free-form ``start_date`` and use it to determine whether the offer is outdated."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecat.errors import ConfigurationError
from sitecat.functions.columns import evaluate_once
from sitecat.functions.text import or_default, strip_whitespace
from sitecat.functions.times import parse_instant

OUTDATED = "outdated"


def parse_start_timestamp() -> Column:
    """Parse ``start_date`` as a timestamp, or null if invalid. ``YYYY-MM-DD`` and ``DD/MM/YYYY`` map to midnight UTC."""
    iso_text = F.regexp_replace(
        strip_whitespace(F.col("start_date")), r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1"
    )
    return evaluate_once(
        F.regexp_replace(iso_text, r"\A\d{4}-\d\d-\d\d\z", "$0T00:00:00"), parse_instant
    )


def classify_start_date(now: datetime) -> Column:
    """Classify as 'undated', 'unreadable', 'upcoming' or 'outdated'. Only a valid past date makes an offer outdated."""
    if now.tzinfo is None:
        raise ConfigurationError("now must carry a time zone")

    def classify_timestamp(start: Column) -> Column:
        return (
            F.when(start.isNull(), "unreadable")
            .when(start > F.lit(now), "upcoming")
            .otherwise(OUTDATED)
        )

    return F.when(
        strip_whitespace(or_default("start_date", "")) == "", "undated"
    ).otherwise(evaluate_once(parse_start_timestamp(), classify_timestamp))
