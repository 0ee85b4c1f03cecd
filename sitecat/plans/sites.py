"""Jobs that read, profile and clean site data."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession

from sitecat.errors import MissingInputError
from sitecat.functions.columns import named
from sitecat.functions.geo import SPAIN_BOUNDS, BoundingBox
from sitecat.operators import cleaning, lookups
from sitecat.reporting import log_metrics
from sitecat.sources import site_files
from sitecat.sources.delimited import (
    read_text_columns,
    read_job_output,
    write_delimited,
)
from sitecat.sources.schemas import BRAND_KEYWORDS, CORRECTIONS, FACILITIES, SITE_FILES
from sitecat.sources.storage import (
    exists,
    materialize,
    resolve_output_folder,
    write_parquet,
)
from sitecat.sources.tables import (
    InputSource,
    conform_to_schema,
    read_non_empty,
    read_optional,
    read_table,
)


def read_cleaned_sites(
    spark: SparkSession, data: InputSource, box: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Return the ``clean_sites`` rows without writing them, so column pruning skips cleaning unused columns."""
    return cleaning.build_cleaned_sites(
        read_table(spark, data, FACILITIES),
        read_optional(spark, data, CORRECTIONS),
        box,
    )


def clean_sites(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    box: BoundingBox = SPAIN_BOUNDS,
) -> DataFrame:
    """Write the sites inside the bounding box with standard column names, repaired text and corrected coordinates.

    Columns outside the declared schema are written but not returned.
    """
    sites = read_non_empty(spark, data, FACILITIES, extras=True)
    prepared_sites = cleaning.prepare_sites(
        sites, read_optional(spark, data, CORRECTIONS)
    )
    observation = Observation()
    path = f"{resolve_output_folder(spark, output)}/processed_facilities"
    cleaned_sites = cleaning.filter_to_bbox(
        prepared_sites.observe(observation, *cleaning.cleaning_counts(box)), box
    )
    write_delimited(cleaned_sites, path)
    log_metrics("clean_sites", **observation.get)
    return read_job_output(spark, path, cleaned_sites.schema).select(
        *cleaned_sites.columns[: len(FACILITIES.columns)]
    )


def clean_sites_report(
    spark: SparkSession, data: InputSource, *, box: BoundingBox = SPAIN_BOUNDS
) -> DataFrame:
    """Count the sites that cleaning corrects, drops (missing or out-of-bounds coordinates) and keeps."""
    prepared_sites = cleaning.prepare_sites(
        read_table(spark, data, FACILITIES), read_optional(spark, data, CORRECTIONS)
    )
    return prepared_sites.agg(*cleaning.cleaning_counts(box))


def repair_site_text(spark: SparkSession, data: InputSource) -> DataFrame:
    """List site text values with mojibake (UTF-8 decoded as a single-byte encoding) and their repaired forms."""
    return cleaning.list_text_repairs(read_table(spark, data, FACILITIES))


def profile_site_text(spark: SparkSession, data: InputSource) -> DataFrame:
    """Profile each text column of the sites to show what cleaning a pull needs."""
    return cleaning.profile_text(read_table(spark, data, FACILITIES))


def tag_site_brands(spark: SparkSession, data: InputSource) -> DataFrame:
    """Tag each site with its operator's brand, using the first keyword that matches its name."""
    sites_with_brand = lookups.with_brand(
        read_table(spark, data, FACILITIES), read_optional(spark, data, BRAND_KEYWORDS)
    )
    return sites_with_brand.select("id", "keyword", "brand")


def import_hand_edited_sheet(
    spark: SparkSession, *, sheet: str, separator: str = ";", output: str | None = None
) -> DataFrame:
    """Import one hand-edited sheet of sites, of any size, as the typed table ``imported_sites``.

    The file may contain both stray quotes and multiline cells. Records are numbered in file order. Known site
    columns get their standard names and types; extra columns are appended as strings.
    """
    if not exists(spark, sheet):
        raise MissingInputError(f"there is no sheet {sheet}")
    raw_sites = read_text_columns(
        spark, sheet, separator, position="_number"
    ).withColumnRenamed("record_no", "extra_record_no")
    typed_sites = conform_to_schema(
        raw_sites, replace(FACILITIES, omissible=tuple(FACILITIES.columns)), extras=True
    )
    numbered_sites = typed_sites.select(
        named("_number").alias("record_no"),
        *map(named, typed_sites.drop("_number").columns),
    )
    imported_sites = write_parquet(
        numbered_sites, f"{resolve_output_folder(spark, output)}/imported_sites"
    )
    log_metrics("import_hand_edited_sheet", records=imported_sites.count())
    return imported_sites


def read_site_files(
    spark: SparkSession, data: InputSource, *, output: str | None = None
) -> DataFrame:
    """Parse delimited site files with arbitrary headers into cells, and write a report of skipped files and records."""
    parsed_files = materialize(
        site_files.parse_site_files(read_table(spark, data, SITE_FILES)), "parsed"
    )
    skipped_count = write_delimited(
        site_files.find_parse_errors(parsed_files),
        f"{resolve_output_folder(spark, output)}/site_file_problems",
    )
    log_metrics("read_site_files", skipped_files_and_records=skipped_count)
    return site_files.explode_cells(parsed_files)


def standardize_site_files(spark: SparkSession, data: InputSource) -> DataFrame:
    """Combine site files of every known layout into one table with a standard schema and normalized ids."""
    return site_files.standardize(read_table(spark, data, SITE_FILES))
