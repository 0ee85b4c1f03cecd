"""Bitmap posting lists that give the map exact counts for any selection of cities and specializations.

There is one posting list per city and specialization, plus one per city covering all of its sites. Each list sets one
bit per site, so the union of the selected lists counts a site once even if it matches several specializations. Each
list also sets one bit per specialization offered by any of its sites, so that visible specializations can be counted
without loading their lists. Bitmaps are sparse: only non-zero words are stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.algorithms.ordering import add_row_numbers
from sitecat.functions.columns import make_struct
from sitecat.functions.text import or_default
from sitecat.operators.openings import ALL_FILTER_COMBINATIONS
from sitecat.operators.selection import CITY, SPECIALIZATION
from sitecat.sources.storage import materialize

# Facet values are numbered from 1. This sentinel means "no city" or "any specialization".
NO_CHOICE = 0
# Both are base-2 exponents. A word has 2**_WORD_BITS bits, matching JavaScript's 32-bit bitwise integers, and a row
# holds up to 2**_ROW_BITS words.
_WORD_BITS, _ROW_BITS = 5, 7
_POSTING_LIST_KEYS = ["kind", "city", "settings"]


def build_filter_index(
    markers: DataFrame, marker_count: int
) -> tuple[DataFrame, DataFrame]:
    """Build and materialize the facet values (facet, choice, number, settings) and posting lists for the markers.

    Posting list rows are (kind, city, settings, sites, kinds), where ``sites`` and ``kinds`` hold (word index, bits)
    pairs. ``settings`` is a bitmask of the checkbox filter combinations that show the row's sites or, for a facet
    value, at least one of its sites. Sites are numbered within each (city, settings) group.
    """
    filter_bits = [
        F.when(filters.shows(), 1 << i).otherwise(0)
        for i, filters in enumerate(ALL_FILTER_COMBINATIONS)
    ]
    sites = markers.select(
        "city", "specializations", sum(filter_bits).alias("settings")
    )
    sites = materialize(
        add_row_numbers(
            sites, ["city", "settings"], ["specializations"], "site", marker_count
        ),
        "numbered",
    )
    specialization_facets = F.transform(
        "specializations", lambda item: make_struct(facet=SPECIALIZATION, choice=item)
    )
    site_facets = sites.select(
        "*",
        F.inline(
            F.array_append(
                specialization_facets, make_struct(facet=CITY, choice=F.col("city"))
            )
        ),
    )
    facet_values = (
        site_facets.dropna(subset="choice")
        .groupBy("facet", "choice")
        .agg(F.bit_or("settings").alias("settings"))
    )
    facet_values = materialize(
        add_row_numbers(facet_values, ["facet"], ["choice"], "number"), "choices"
    )
    value_id = F.col("number")
    is_city = F.col("facet") == CITY
    encoded_sites = (
        skew_safe_join(
            site_facets.drop("specializations"),
            facet_values.drop("settings"),
            ["facet", "choice"],
        )
        .groupBy(F.col("city").alias("name"), "settings", "site")
        .agg(
            or_default(F.max(F.when(is_city, value_id)), NO_CHOICE).alias("city"),
            F.collect_list(F.when(~is_city, value_id)).alias("kinds"),
        )
    )
    return facet_values, materialize(_build_posting_lists(encoded_sites), "postings")


def _build_posting_lists(sites: DataFrame) -> DataFrame:
    words = F.concat(
        _words(F.array("site"), of_sites=True), _words(F.col("kinds"), of_sites=False)
    )
    indexed_word = F.array("place", "bits")
    is_site_word = F.col("of_sites")
    return (
        sites.withColumn("words", words)
        .withColumn("kind", F.explode(F.array_append("kinds", NO_CHOICE)))
        .select(*_POSTING_LIST_KEYS, F.inline("words"))
        .groupBy(*_POSTING_LIST_KEYS, "of_sites", "place")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(*_POSTING_LIST_KEYS, F.shiftright("place", _ROW_BITS).alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.when(is_site_word, indexed_word))).alias(
                "sites"
            ),
            F.sort_array(F.collect_list(F.when(~is_site_word, indexed_word))).alias(
                "kinds"
            ),
        )
        .drop("part")
    )


def _words(positions: Column, of_sites: bool) -> Column:
    """Encode an array of bit positions, which must be distinct, as the non-zero words of a sparse bitmap."""

    def build_word(word_index: Column) -> Column:
        def set_bit(acc: Column, position: Column) -> Column:
            mask = F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                (position % 2**_WORD_BITS).cast("int"),
            )
            return F.when(
                F.shiftright(position, _WORD_BITS) == word_index, acc + mask
            ).otherwise(acc)

        return make_struct(
            of_sites=of_sites,
            place=word_index,
            bits=F.aggregate(positions, F.lit(0).cast("bigint"), set_bit),
        )

    return F.transform(
        F.array_distinct(
            F.transform(positions, lambda position: F.shiftright(position, _WORD_BITS))
        ),
        build_word,
    )
