"""Parse the reporting server's catalog of saved questions, each of which is a JSON card."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.functions.columns import with_column_no_pushdown
from sitecat.functions.json_values import (
    as_digits,
    as_integer,
    as_string,
    get_json_token,
    parse_tokens,
)
from sitecat.functions.text import (
    MISSING_PLACEHOLDER,
    find_keywords,
    or_default,
    truncate_text,
)

# Keywords in a question's name that suggest it returns sites.
SITE_KEYWORDS = (
    "facility",
    "hospital",
    "clinic",
    "centro",
    "instalacion",
    "healthcare",
    "health",
)

DEFAULT_LISTING_LIMIT = 20
LISTING_COLUMNS = (
    "id",
    "name",
    "description",
    "collection_name",
    "database_id",
    "table_id",
)
DESCRIPTION_LENGTH = 100

_FIELDS = (
    "id",
    "name",
    "description",
    "collection",
    "database_id",
    "table_id",
    "created_at",
    "updated_at",
)


def _parse_cards(cards: DataFrame) -> DataFrame:
    """Parse ``card`` into a struct of JSON tokens, or null if it is not a single well-formed JSON object."""
    schema = f"struct<{', '.join(f'{name}: string' for name in _FIELDS)}>"
    return with_column_no_pushdown(cards, "card", parse_tokens(F.col("card"), schema))


def flatten(cards: DataFrame) -> DataFrame:
    """Return one row per parseable card, defaulting missing descriptive fields to 'N/A'."""
    card = F.col("card")
    return (
        _parse_cards(cards)
        .filter(card.isNotNull())
        .select(
            "card_no",
            as_integer(card["id"]).alias("id"),
            as_string(card["name"]).alias("name"),
            or_default(as_string(card["description"]), MISSING_PLACEHOLDER).alias(
                "description"
            ),
            or_default(
                as_string(get_json_token(card["collection"], "$.name")),
                MISSING_PLACEHOLDER,
            ).alias("collection_name"),
            as_integer(card["database_id"]).alias("database_id"),
            as_integer(card["table_id"]).alias("table_id"),
            or_default(as_string(card["created_at"]), MISSING_PLACEHOLDER).alias(
                "created_at"
            ),
            or_default(as_string(card["updated_at"]), MISSING_PLACEHOLDER).alias(
                "updated_at"
            ),
        )
    )


def search_cards(
    cards: DataFrame, keywords: Sequence[str] = SITE_KEYWORDS
) -> DataFrame:
    """Return the cards whose name contains a keyword, along with the matched keywords."""
    description = truncate_text(F.col("description"), DESCRIPTION_LENGTH).alias(
        "description"
    )
    matched_keywords = find_keywords(F.col("name"), keywords).alias("keywords")
    return (
        flatten(cards)
        .select("card_no", "id", "name", description, matched_keywords)
        .filter(F.size("keywords") > 0)
    )


def list_cards(
    cards: DataFrame,
    limit: int = DEFAULT_LISTING_LIMIT,
    keywords: Sequence[str] = SITE_KEYWORDS,
) -> DataFrame:
    """Format the first ``limit`` catalog entries for display. ``readable`` is false for those that fail to parse."""
    head_df = cards.orderBy("card_no").limit(limit)
    entries_df = head_df.agg(
        F.sort_array(F.collect_list(F.struct("card_no", "card"))).alias("entries")
    )
    indexed_df = entries_df.select(
        F.posexplode("entries").alias("place", "entry")
    ).select("place", "entry.*")
    card = F.col("card")
    return _parse_cards(indexed_df).select(
        "card_no",
        F.coalesce(as_digits(card["id"]), F.format_string("unknown_%d", "place")).alias(
            "id"
        ),
        or_default(as_string(card["name"]), "Unknown").alias("name"),
        truncate_text(
            or_default(as_string(card["description"]), MISSING_PLACEHOLDER),
            DESCRIPTION_LENGTH,
        ).alias("description"),
        or_default(
            as_string(get_json_token(card["collection"], "$.name")), MISSING_PLACEHOLDER
        ).alias("collection_name"),
        or_default(as_digits(card["database_id"]), MISSING_PLACEHOLDER).alias(
            "database_id"
        ),
        or_default(as_digits(card["table_id"]), MISSING_PLACEHOLDER).alias("table_id"),
        (F.size(find_keywords(as_string(card["name"]), keywords)) > 0).alias(
            "about_sites"
        ),
        card.isNotNull().alias("readable"),
    )
