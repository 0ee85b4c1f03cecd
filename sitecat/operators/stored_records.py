"""JSON tables of the map's site records, written in full or updated incrementally.

A record depends on the sites and correction sheet rows that share its lower-cased name, and on the openings of the
single site that the name resolves to. A site change therefore affects its old and new names, and only the combined
rows for those names are recomputed. A shift that changes or starts affects the names of its old and new sites. Of
these candidates, only records that actually differ are rebuilt, and only their partitions are rewritten. Each
candidate set is materialized so that Spark knows its size and, while it is small, avoids shuffling the large tables.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitecat.algorithms.joins import skew_safe_join
from sitecat.functions.text import id_text
from sitecat.operators import geocoding, records
from sitecat.operators.corrections import combine
from sitecat.operators.current_state import CurrentStateTable
from sitecat.operators.differences import RECORD_FIELDS, diff_records
from sitecat.operators.lookups import with_brand
from sitecat.operators.openings import is_published_externally, is_upcoming
from sitecat.session import run_concurrently
from sitecat.sources.buckets import BucketedTable, merge_rows
from sitecat.sources.schemas import (
    AVAILABLE_SHIFTS,
    COMBINED,
    LONG,
    OFFERS,
    TEXT,
    build_schema,
)
from sitecat.sources.storage import materialize
from sitecat.sources.updates import StagedUpdate, read_metadata

RECORDS_TABLE = "site_records"
OVERFLOW_PAGES_TABLE = "site_record_pages"

_NAME_COLUMN = "nombre_original"
_STATE_DIR = "_record_state"
# Stored inside the records table, so it is deleted when another job overwrites the table.
_OWNER_MARKER_FILE = f"{RECORDS_TABLE}/_kept_current"
_LAST_RUN_FILE = f"{_STATE_DIR}/last_run.json"
_EMPTY_WRITE_COUNTS = ((RECORDS_TABLE, 0), (OVERFLOW_PAGES_TABLE, 0))
_JSON_WRITE_OPTIONS = {"format": "json", "ignoreNullFields": False}
_SITES_SCHEMA = build_schema(id=LONG, name=TEXT, address=TEXT, address_city=TEXT)
_LINES_SCHEMA = StructType(
    [COMBINED.schema[name] for name in (_NAME_COLUMN, *RECORD_FIELDS)]
    + build_schema(rest=LONG).fields
)


class RecordTables:
    """A folder's records table, partitioned by name, and overflow pages table, partitioned by site."""

    def __init__(
        self, spark: SparkSession, folder: str, page_size: int = records.PAGE_SIZE
    ) -> None:
        self._spark, self._page_size = spark, page_size
        record_schema, page_schema = map(
            StructType.fromDDL, (records.RECORD_SCHEMA, records.PAGE_SCHEMA)
        )
        self.records = BucketedTable(
            spark,
            folder,
            RECORDS_TABLE,
            record_schema,
            [_NAME_COLUMN],
            F.col(_NAME_COLUMN),
            _JSON_WRITE_OPTIONS,
        )
        self.further_pages = BucketedTable(
            spark,
            folder,
            OVERFLOW_PAGES_TABLE,
            page_schema,
            ["id"],
            F.col("id"),
            _JSON_WRITE_OPTIONS,
        )

    def write(
        self,
        update: StagedUpdate,
        combined: DataFrame,
        available_shifts: DataFrame,
        published_offers: DataFrame,
        brand_keywords: DataFrame,
        stale_lines: DataFrame | None = None,
    ) -> dict[str, int]:
        """Stage the records built from ``combined`` and return the number of rows written to each table.

        Without ``stale_lines``, overwrite all stored records. Otherwise upsert, replacing only the records whose
        names appear in ``combined`` or ``stale_lines``.
        """

        def build_pages() -> DataFrame:
            entry_builders = partial(records.shift_entries, available_shifts), partial(
                records.offer_entries, published_offers
            )
            return materialize(
                records.paginate_entries(
                    *_run_concurrently(self._spark, *entry_builders), self._page_size
                ),
                "pages",
            )

        def build_summaries() -> tuple[DataFrame, int]:
            df = materialize(
                records.build_site_summaries(
                    combined, available_shifts, published_offers, brand_keywords
                ),
                "summaries",
            )
            return (
                df,
                df.agg(F.sum(F.col("total") + F.col("offers") + 1)).first()[0] or 0,
            )

        pages, (summaries, entry_count) = _run_concurrently(
            self._spark, build_pages, build_summaries
        )
        site_records = records.site_records(summaries, pages, self._page_size)
        overflow_pages = _filter_by_sites(
            pages.filter("page_no > 1"), summaries
        ).withColumn("id", id_text(F.col("facility_id")))
        if stale_lines is None:
            writes = {
                RECORDS_TABLE: partial(
                    self.records.fill, update, site_records, entry_count
                ),
                OVERFLOW_PAGES_TABLE: partial(
                    self.further_pages.fill, update, overflow_pages, entry_count
                ),
            }
        else:
            stale_overflow_ids = (
                self.records.read(stale_lines)
                .filter(F.col("pages") > 1)
                .join(stale_lines, _NAME_COLUMN, "semi")
                .select("id")
            )
            writes = {
                RECORDS_TABLE: partial(
                    self.records.upsert, update, site_records, stale_lines
                ),
                OVERFLOW_PAGES_TABLE: lambda: self.further_pages.upsert(
                    update, overflow_pages, materialize(stale_overflow_ids, "continued")
                ),
            }
        return run_concurrently(self._spark, writes)


@dataclass(frozen=True)
class RecordSources:
    """Record inputs other than sites and shifts. ``version`` changes whenever any of them may have changed."""

    sheet: DataFrame
    responses: DataFrame
    centroids: DataFrame
    keywords: DataFrame
    published: DataFrame
    country: str
    version: list[str | None]

    def lines(self, sites: DataFrame, name_keys: DataFrame | None = None) -> DataFrame:
        """Materialize the combined rows for ``name_keys``, or all if None. ``rest`` is a hash of brand and offers."""
        sites = _filter_by_name_keys(sites, "name", name_keys)
        sheet = _filter_by_name_keys(self.sheet, _NAME_COLUMN, name_keys)
        responses, offers = self.responses, self.published
        if name_keys is not None:
            sites = materialize(sites, "suspect-sites")
            offers = _filter_by_sites(
                offers, sites.withColumnRenamed("id", "facility_id")
            )
        geocode_requests = geocoding.requests(sites, sheet, self.country)
        if name_keys is not None:
            responses = skew_safe_join(
                responses,
                geocode_requests.select("query_text").distinct(),
                "query_text",
                "semi",
            )
        combined = combine(
            sheet,
            geocoding.resolve_coordinates(geocode_requests, responses, self.centroids),
            sites,
        )
        offer_hash = F.xxhash64(F.to_json(F.struct(*OFFERS.columns))).cast(
            "decimal(20,0)"
        )
        offer_checksums = offers.groupBy("facility_id").agg(
            F.sum(offer_hash).alias("offers")
        )
        with_checksums = skew_safe_join(combined, offer_checksums, "facility_id")
        branded = with_brand(
            with_checksums.withColumn("name", records.display_name()), self.keywords
        )
        return materialize(
            branded.select(
                _NAME_COLUMN,
                *RECORD_FIELDS,
                F.xxhash64("brand", "offers").alias("rest"),
            ),
            "lines",
        )


class IncrementalRecordStore:
    """A folder's records, plus the state they were last built from: sites, shifts and combined rows.

    Until the first refresh persists that state, it is derived from the source snapshots as of ``snapshot_time``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_sites: Callable[[], DataFrame],
        load_shifts: Callable[[], DataFrame],
        snapshot_time: datetime,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._pulled_at = snapshot_time
        self._sites = CurrentStateTable(
            spark, folder, f"{_STATE_DIR}/sites", _SITES_SCHEMA, load_sites
        )
        self._shifts = CurrentStateTable(
            spark,
            folder,
            f"{_STATE_DIR}/shifts",
            AVAILABLE_SHIFTS.schema,
            lambda: load_shifts().filter(is_published_externally()),
        )
        self._lines = BucketedTable(
            spark,
            folder,
            f"{_STATE_DIR}/lines",
            _LINES_SCHEMA,
            [_NAME_COLUMN],
            F.col(_NAME_COLUMN),
        )
        self._tables = RecordTables(spark, folder)

    def refresh(
        self,
        update: StagedUpdate,
        site_changes: DataFrame,
        shift_changes: DataFrame,
        sources: RecordSources,
        now: datetime,
    ) -> tuple[DataFrame, dict[str, int]]:
        """Stage updates from the change feeds, sources and elapsed time. Return the differences and write counts."""
        last_run = read_metadata(self._spark, f"{self._folder}/{_LAST_RUN_FILE}")
        owns_records = last_run and read_metadata(
            self._spark, f"{self._folder}/{_OWNER_MARKER_FILE}"
        )
        current_run = {"now": now.isoformat(), "sources": sources.version}
        since = datetime.fromisoformat(last_run["now"]) if last_run else self._pulled_at
        published_changes = shift_changes.withColumn(
            "is_deleted",
            F.col("is_deleted") | ~is_published_externally().eqNullSafe(True),
        )

        def load_lines_and_site_delta() -> list[DataFrame]:
            load_lines = (
                self._lines.read
                if last_run
                else partial(sources.lines, self._sites.read())
            )
            return _run_concurrently(
                self._spark,
                load_lines,
                partial(self._sites.newer, site_changes, "name"),
            )

        load_shift_delta = partial(self._shifts.newer, published_changes, "facility_id")
        (existing_lines, site_delta), shift_delta = _run_concurrently(
            self._spark, load_lines_and_site_delta, load_shift_delta
        )
        shifts_before = self._shifts.read().filter(is_upcoming(since))
        shifts_after = self._shifts.read(shift_delta).filter(is_upcoming(now))
        # The other sources have no change feed. If any of them changed, recompute and compare the rows for every name.
        sources_unchanged = not last_run or last_run["sources"] == sources.version
        name_keys = (
            _distinct_name_keys(site_delta, "name", "before.name")
            if sources_unchanged
            else None
        )
        lines_unchanged = sources_unchanged and site_delta.isEmpty()
        if owns_records and lines_unchanged and since == now and shift_delta.isEmpty():
            return diff_records(
                *[(existing_lines.limit(0), shifts_after.limit(0))] * 2
            ), dict(_EMPTY_WRITE_COUNTS)

        recomputed_lines, candidates = _run_concurrently(
            self._spark,
            lambda: (
                existing_lines.limit(0)
                if lines_unchanged
                else sources.lines(self._sites.read(site_delta), name_keys)
            ),
            partial(
                self._suspects,
                existing_lines,
                name_keys,
                shift_delta,
                *sorted([since, now]),
            ),
        )
        before = candidates.drop("is_named")
        after = recomputed_lines.union(
            candidates.filter("NOT is_named").drop("is_named")
        )
        differences = materialize(
            diff_records((before, shifts_before), (after, shifts_after)), "differences"
        )
        stale_lines, updated_lines = _lines_to_rebuild(before, after, differences)
        all_lines = merge_rows(
            existing_lines, updated_lines, [_NAME_COLUMN], stale_lines
        )

        def write_records() -> dict[str, int]:
            if not owns_records:
                write_counts = self._tables.write(
                    update, all_lines, shifts_after, sources.published, sources.keywords
                )
                update.note(_OWNER_MARKER_FILE, True)
                return write_counts
            if stale_lines.union(updated_lines).isEmpty():
                return dict(_EMPTY_WRITE_COUNTS)
            opening_loaders = [
                partial(materialize, _filter_by_sites(df, updated_lines), "openings")
                for df in (shifts_after, sources.published)
            ]
            return self._tables.write(
                update,
                updated_lines,
                *_run_concurrently(self._spark, *opening_loaders),
                sources.keywords,
                stale_lines,
            )

        def write_lines() -> None:
            if last_run:
                self._lines.upsert(update, updated_lines, stale_lines)
            else:
                self._lines.fill(update, all_lines, existing_lines.count())

        state_merges = partial(self._sites.merge, update, site_delta), partial(
            self._shifts.merge, update, shift_delta
        )
        write_counts, *_ = _run_concurrently(
            self._spark, write_records, write_lines, *state_merges
        )
        if current_run != last_run:
            update.note(_LAST_RUN_FILE, current_run)
        return differences, write_counts

    def _suspects(
        self,
        existing_lines: DataFrame,
        name_keys: DataFrame | None,
        shift_delta: DataFrame,
        start_time: datetime,
        end_time: datetime,
    ) -> DataFrame:
        """Materialize rows matching ``name_keys`` (``is_named``) or sites whose shifts changed or started in the interval."""
        started_shift_sites = (
            self._shifts.read()
            .filter(is_upcoming(start_time) & ~is_upcoming(end_time))
            .select("facility_id")
        )
        changed_shift_sites = shift_delta.select(
            F.explode(F.array("facility_id", "before.facility_id"))
        )
        shift_matches = _filter_by_sites(
            existing_lines,
            materialize(
                started_shift_sites.union(changed_shift_sites).distinct(), "restaffed"
            ),
        )
        name_matches = _filter_by_name_keys(
            existing_lines, _NAME_COLUMN, name_keys
        ).withColumn("is_named", F.lit(True))
        return materialize(
            name_matches.union(
                _filter_by_name_keys(
                    shift_matches, _NAME_COLUMN, name_keys, "anti"
                ).select("*", F.lit(False))
            ),
            "suspects",
        )


def _lines_to_rebuild(
    before: DataFrame, after: DataFrame, differences: DataFrame
) -> list[DataFrame]:
    """Materialize the old and new rows of changed records, and of same-name records because they share pages."""
    hash_changes = after.select(_NAME_COLUMN, "rest").subtract(
        before.select(_NAME_COLUMN, "rest")
    )
    dirty_keys = _distinct_name_keys(
        differences.select(_NAME_COLUMN).union(hash_changes.select(_NAME_COLUMN)),
        _NAME_COLUMN,
    )
    tagged_lines = before.withColumn("is_new", F.lit(False)).union(
        after.withColumn("is_new", F.lit(True))
    )
    dirty_lines = materialize(
        _filter_by_name_keys(tagged_lines, _NAME_COLUMN, dirty_keys), "dirty"
    )
    return [
        dirty_lines.filter(F.col("is_new") == is_new).drop("is_new")
        for is_new in (False, True)
    ]


def _run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    return list(run_concurrently(spark, dict(enumerate(actions))).values())


def _name_key(name: str) -> Column:
    """Hash a name column into a case-insensitive, non-null join key. A collision only adds an extra candidate."""
    return F.xxhash64(F.lower(name))


def _distinct_name_keys(df: DataFrame, *name_cols: str) -> DataFrame:
    return df.select(
        F.explode(F.array(*map(_name_key, name_cols))).alias("name_key")
    ).distinct()


def _filter_by_name_keys(
    df: DataFrame, name: str, name_keys: DataFrame | None, how: str = "semi"
) -> DataFrame:
    """Semi- or anti-join ``df`` to ``name_keys`` on the hashed ``name`` column. None matches every key."""
    if name_keys is None:
        return df if how == "semi" else df.limit(0)
    return skew_safe_join(
        df.withColumn("name_key", _name_key(name)), name_keys, "name_key", how
    ).drop("name_key")


def _filter_by_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    return skew_safe_join(
        df, sites.select("facility_id").distinct(), "facility_id", "semi"
    )
