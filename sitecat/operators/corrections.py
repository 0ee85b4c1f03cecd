"""Join the manually maintained corrections sheet to sites, validate it, and merge geocoded rows into it.

Corrections are matched to sites by case-insensitive name. If a name has several lines, the first takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.edit_distance import edit_distance_join
from sitecat.algorithms.graphs import resolve_chains
from sitecat.algorithms.joins import skew_safe_join, first_per_key
from sitecat.algorithms.ordering import add_row_numbers
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.functions.text import fold, or_default
from sitecat.sources.schemas import CORRECTIONS
from sitecat.sources.storage import materialize

SHEET_COLUMNS = [name for name in CORRECTIONS.columns if name != "line_no"]
UNDETERMINED_TYPE = "TO_BE_DETERMINED"
MAX_EDIT_DISTANCE = 2


def _with_name_key(df: DataFrame, name_col: str) -> DataFrame:
    return df.withColumn("_name_key", F.lower(name_col))


def _first_correction_per_name(corrections: DataFrame, *columns: str) -> DataFrame:
    """Return the first line for each lowercased name, with the given columns in a ``correction`` struct."""
    keyed = _with_name_key(
        corrections.dropna(subset="nombre_original"), "nombre_original"
    )
    return keyed.groupBy("_name_key").agg(
        F.min_by(F.struct(*columns), "line_no").alias("correction")
    )


def with_correction(sites: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add a ``correction`` struct with the corrected coordinates and reason, or null if the site has no match."""
    lookup = _first_correction_per_name(
        corrections, "latitud_corregida", "longitud_corregida", "fuente_problema"
    )
    return skew_safe_join(_with_name_key(sites, "name"), lookup, "_name_key").drop(
        "_name_key"
    )


def filter_uncorrected(sites: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the sites whose ``name`` has no match in the corrections sheet."""
    corrected_names = (
        _with_name_key(corrections, "nombre_original").select("_name_key").distinct()
    )
    return skew_safe_join(
        _with_name_key(sites, "name"), corrected_names, "_name_key", "anti"
    ).drop("_name_key")


def as_corrections(geocoded_sites: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert successfully geocoded sites to the corrections schema, preceded by ``passthrough_columns``."""
    return geocoded_sites.dropna(subset="label").select(
        *passthrough_columns,
        F.col("name").alias("nombre_original"),
        F.col("name").alias("nombre_correcto"),
        F.col("address_city").alias("ciudad"),
        F.lit(UNDETERMINED_TYPE).alias("tipo"),
        F.col("address").alias("direccion"),
        F.col("latitude").alias("latitud_corregida"),
        F.col("longitude").alias("longitud_corregida"),
        F.concat(F.lit("Geocoded via "), "source", F.lit(" - "), "label").alias(
            "fuente_problema"
        ),
    )


def select_correction_per_name(
    corrections: DataFrame,
    geocoded_sites: DataFrame,
    site_order: Sequence[str] = ("id",),
) -> DataFrame:
    """Return one correction per exact name: the first manual line, falling back to the first geocoded site."""
    manual = corrections.select("line_no", *SHEET_COLUMNS).withColumn(
        "priority", F.lit(0)
    )
    geocoded = as_corrections(geocoded_sites, *site_order).withColumn(
        "priority", F.lit(1)
    )
    candidates = manual.unionByName(geocoded, allowMissingColumns=True)
    return first_per_key(
        candidates, "nombre_original", ["priority", "line_no", *site_order]
    )


def combine(
    corrections: DataFrame,
    geocoded_sites: DataFrame,
    sites: DataFrame,
    site_order: Sequence[str] = ("id",),
) -> DataFrame:
    """Merge manual and geocoded corrections into one row per exact name and add ``facility_id``.

    The id comes from the last site in ``site_order`` with a case-insensitive name match.
    """
    selected = select_correction_per_name(corrections, geocoded_sites, site_order)
    last_id = (
        F.max("id")
        if tuple(site_order) == ("id",)
        else F.max_by("id", F.struct(*site_order))
    )
    ids_by_name = (
        _with_name_key(sites, "name")
        .groupBy("_name_key")
        .agg(last_id.alias("facility_id"))
    )
    joined = skew_safe_join(
        _with_name_key(selected, "nombre_original"), ids_by_name, "_name_key"
    )
    return joined.select(*SHEET_COLUMNS, "facility_id")


def append_corrections(
    corrections: DataFrame, new_corrections: DataFrame, order_by: str
) -> DataFrame:
    """Append ``new_corrections`` to the sheet, continuing its line numbers in ascending ``order_by`` order."""
    max_line_no = corrections.agg(or_default(F.max("line_no"), 0)).scalar()
    numbered = add_row_numbers(new_corrections, [], [order_by], "place").withColumn(
        "line_no", F.col("place") + max_line_no
    )
    return corrections.select(*CORRECTIONS.columns).unionByName(
        numbered.select(*CORRECTIONS.columns)
    )


def check_lines(
    corrections: DataFrame, sites: DataFrame, bbox: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Validate each line of the corrections sheet.

    Report the number of matching sites, any earlier line that shadows it, and whether its coordinates conflict with
    that line or are not inside the bounding box.
    """
    first_lines = _first_correction_per_name(
        corrections, "line_no", "latitud_corregida", "longitud_corregida"
    )
    site_counts = _with_name_key(sites, "name").groupBy("_name_key").count()
    per_name = first_lines.join(site_counts, "_name_key", "left")
    first_line = F.col("correction")
    shadowed_by = F.when(
        first_line["line_no"] < F.col("line_no"), first_line["line_no"]
    )
    coords_match = [
        first_line[name].eqNullSafe(F.col(name))
        for name in ("latitud_corregida", "longitud_corregida")
    ]
    return skew_safe_join(
        _with_name_key(corrections, "nombre_original"), per_name, "_name_key"
    ).select(
        "line_no",
        or_default("count", 0).alias("matched_sites"),
        shadowed_by.alias("shadowed_by"),
        (shadowed_by.isNotNull() & ~(coords_match[0] & coords_match[1])).alias(
            "conflicting"
        ),
        (~bbox.holds("latitud_corregida", "longitud_corregida")).alias("bad_position"),
    )


def suggest_sites(
    corrections: DataFrame, sites: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match unmatched corrections to sites by normalized name, within an edit distance of ``max_edits``.

    Return the number of candidate sites and the closest match for each unmatched line.
    """
    site_name_keys = _with_name_key(sites, "name").select("_name_key").distinct()
    keyed = _with_name_key(
        corrections.dropna(subset="nombre_original"), "nombre_original"
    )
    unmatched = skew_safe_join(keyed, site_name_keys, "_name_key", "anti")
    queries = materialize(
        unmatched.select("line_no", fold(F.col("nombre_original")).alias("sought")),
        "sought",
    )
    sites_by_name = sites.groupBy(fold(F.col("name")).alias("known"))
    site_counts = sites_by_name.agg(
        F.count("*").alias("sites"), F.min("id").alias("id")
    )
    candidates = materialize(site_counts, "known").filter(F.col("known") != "")
    query_names = queries.select("sought").filter(F.col("sought") != "").distinct()
    best_matches = (
        skew_safe_join(
            edit_distance_join(query_names, candidates.select("known"), max_edits),
            candidates,
            "known",
            "inner",
        )
        .groupBy("sought")
        .agg(
            F.sum("sites").alias("candidates"),
            F.min(F.struct("edits", "id")).alias("best"),
        )
    )
    return skew_safe_join(queries, best_matches, "sought").select(
        "line_no",
        or_default("candidates", 0).alias("candidates"),
        F.col("best.id").alias("suggested_id"),
        "best.edits",
    )


def final_names(corrections: DataFrame) -> DataFrame:
    """Resolve each chain of renames to its final name, flagging chains that lead into a cycle."""
    name_pairs = corrections.select("nombre_original", "nombre_correcto", "line_no")
    first_lines = first_per_key(name_pairs, "nombre_original", "line_no")
    renames = (
        first_lines.drop("line_no")
        .toDF("node", "next")
        .filter(F.col("node") != F.col("next"))
    )
    return resolve_chains(renames).select(
        F.col("node").alias("nombre_original"),
        F.col("end").alias("final_name"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("circular"),
    )
