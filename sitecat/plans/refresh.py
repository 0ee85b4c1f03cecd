"""End-to-end pipeline from server responses to the map's records, resumable by stage.

Each stage writes a checkpoint file to ``_receipts`` once all its outputs are written. The checkpoint records
the output fingerprints and input versions, including the upstream stage's run id, so a stage is skipped only
if it is both complete and up to date.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sitecat.defaults import PULL_TIME
from sitecat.errors import MissingInputError, ConfigurationError
from sitecat.operators.openings import filter_published_offers
from sitecat.operators.stored_records import (
    OVERFLOW_PAGES_TABLE,
    RECORDS_TABLE,
    RecordTables,
)
from sitecat.plans.geocoding import read_combined, write_combined
from sitecat.plans.landing import (
    LANDED_SCHEMAS,
    land,
    parse_reply_files,
    read_landed,
    reply_paths,
    write_landed,
)
from sitecat.plans.publishing import write_site_records
from sitecat.reporting import log_metrics
from sitecat.session import run_concurrently
from sitecat.sources import storage
from sitecat.sources.schemas import (
    BRAND_KEYWORDS,
    CITY_CENTROIDS,
    COMBINED,
    CORRECTIONS,
    GEOCODER_RESPONSES,
    QUESTION_RESPONSES,
    TableSpec,
)
from sitecat.sources.tables import (
    InputSource,
    has_table,
    read_optional,
    read_table,
    get_table_version,
)

_INGEST_ORDER = ("response_id", "record_no")


def _get_source_version(spark: SparkSession, data: InputSource) -> list[str]:
    """Return the version of the responses table, falling back to the fingerprints of the saved response files."""
    table_version = get_table_version(spark, data, QUESTION_RESPONSES)
    return (
        [table_version]
        if table_version
        else [
            storage.fingerprint(spark, path)
            for path in reply_paths(spark, data).values()
        ]
    )


def _run_land_stage(
    spark: SparkSession, data: InputSource, folder: str, now: datetime
) -> dict[str, int]:
    if not has_table(spark, data, QUESTION_RESPONSES) and reply_paths(spark, data):
        return write_landed(spark, parse_reply_files(spark, data), folder, now)
    return land(read_table(spark, data, QUESTION_RESPONSES), folder, now)


def _run_combine_stage(
    spark: SparkSession, data: InputSource, folder: str, _now: datetime
) -> dict[str, int]:
    sites = read_landed(spark, folder, "raw_facilities").select(
        *_INGEST_ORDER, "id", "name", "address", "address_city"
    )
    return write_combined(
        storage.materialize(sites, "sites"), data, folder, site_order=_INGEST_ORDER
    )


def _run_records_stage(
    spark: SparkSession, data: InputSource, folder: str, _now: datetime
) -> dict[str, int]:
    inputs = {
        "combined": read_combined(spark, folder),
        "shifts": read_landed(spark, folder, "available_shifts"),
        "offers": filter_published_offers(
            read_landed(spark, folder, "available_offers")
        ),
    }
    # Each input is used more than once, so materialize it as Parquet to avoid reparsing the text.
    materialized = run_concurrently(
        spark,
        {name: partial(storage.materialize, df, name) for name, df in inputs.items()},
    )
    return write_site_records(
        *materialized.values(), read_optional(spark, data, BRAND_KEYWORDS), folder
    )


@dataclass(frozen=True)
class Stage:
    run: Callable[[SparkSession, InputSource, str, datetime], dict[str, int]]
    inputs: tuple[TableSpec, ...]
    outputs: tuple[str, ...]
    after: str | None = None


STAGES = {
    "land": Stage(_run_land_stage, (), tuple(LANDED_SCHEMAS)),
    "combine": Stage(
        _run_combine_stage,
        (CORRECTIONS, GEOCODER_RESPONSES, CITY_CENTROIDS),
        (COMBINED.name,),
        after="land",
    ),
    "records": Stage(
        _run_records_stage,
        (BRAND_KEYWORDS,),
        (RECORDS_TABLE, OVERFLOW_PAGES_TABLE),
        after="combine",
    ),
}


def full_refresh(
    spark: SparkSession,
    data: InputSource,
    *,
    output: str | None = None,
    now: datetime | None = PULL_TIME,
    stage: str | None = None,
) -> DataFrame:
    """Ingest a pull, correct its coordinates and write the map's records, resuming after the last completed stage.

    Returns a summary of each record. If ``stage`` (land, combine or records) is given, runs only that stage, even
    if it is up to date, and returns its row counts. If ``now`` is None, an incomplete refresh of the same
    pull resumes with its original start time; any other refresh uses the current time.
    """
    if stage is not None and stage not in STAGES:
        raise ConfigurationError(f"no stage {stage}; there are {', '.join(STAGES)}")
    refresh = _Refresh.begin(
        spark, data, storage.resolve_output_folder(spark, output), now
    )
    if stage is None:
        for stage_name in STAGES:
            refresh.bring_up_to_date(stage_name)
        summary_columns = (
            "nombre_original",
            "id",
            "name",
            "latitude",
            "longitude",
            "brand",
            "shift_stats.*",
        )
        return (
            RecordTables(spark, refresh.folder).records.read().select(*summary_columns)
        )
    return spark.createDataFrame(
        list(refresh.run(stage).items()), "measure string, row_count bigint"
    )


@dataclass(frozen=True)
class _Refresh:
    spark: SparkSession
    data: InputSource
    folder: str
    now: datetime

    @classmethod
    def begin(
        cls, spark: SparkSession, data: InputSource, folder: str, now: datetime | None
    ) -> "_Refresh":
        """Record the start time and the final stage's checkpoint. A newer checkpoint means this refresh completed."""
        start_marker_path = f"{folder}/_receipts/begun.json"
        final_checkpoint_path = f"{folder}/_receipts/{list(STAGES)[-1]}.json"
        state = [
            *_get_source_version(spark, data),
            storage.fingerprint(spark, final_checkpoint_path),
        ]
        saved_marker = (
            json.loads(storage.read_text(spark, start_marker_path))
            if storage.exists(spark, start_marker_path)
            else {}
        )
        if now is None:
            now = (
                datetime.fromisoformat(saved_marker["now"])
                if saved_marker.get("state") == state
                else datetime.now(UTC)
            )
        refresh = cls(spark, data, folder, now)
        new_marker = {"now": now.isoformat(), "state": state}
        if new_marker != saved_marker and not all(map(refresh.is_current, STAGES)):
            with storage.replacing(spark, start_marker_path) as staging_path:
                storage.write_text(
                    spark, staging_path, json.dumps(new_marker, indent=2)
                )
        return refresh

    def is_current(self, stage_name: str) -> bool:
        checkpoint = self._receipt(stage_name)
        return checkpoint is not None and checkpoint["made_from"] == self._made_from(
            stage_name
        )

    def bring_up_to_date(self, stage_name: str) -> None:
        if self.is_current(stage_name):
            log_metrics(
                f"full_refresh {stage_name}",
                skipped=True,
                **self._receipt(stage_name)["rows"],
            )
        else:
            self.run(stage_name)

    def run(self, stage_name: str) -> dict[str, int]:
        input_versions = self._made_from(stage_name)
        with storage.short_lived_scratch(self.spark):
            row_counts = STAGES[stage_name].run(
                self.spark, self.data, self.folder, self.now
            )
        checkpoint = {
            "run": uuid4().hex,
            "made_from": input_versions,
            "outputs": self._outputs(stage_name),
            "rows": row_counts,
        }
        with storage.replacing(
            self.spark, self._receipt_path(stage_name)
        ) as staging_path:
            storage.write_text(
                self.spark, staging_path, json.dumps(checkpoint, indent=2)
            )
        log_metrics(f"full_refresh {stage_name}", skipped=False, **row_counts)
        return row_counts

    def _receipt_path(self, stage_name: str) -> str:
        return f"{self.folder}/_receipts/{stage_name}.json"

    def _receipt(self, stage_name: str) -> dict | None:
        """Return the stage's checkpoint, or None if it is missing or any output has since been replaced or removed."""
        if not storage.exists(self.spark, self._receipt_path(stage_name)):
            return None
        checkpoint = json.loads(
            storage.read_text(self.spark, self._receipt_path(stage_name))
        )
        return (
            checkpoint if checkpoint["outputs"] == self._outputs(stage_name) else None
        )

    def _outputs(self, stage_name: str) -> list[str | None]:
        success_markers = [
            f"{self.folder}/{output}/{storage.SUCCESS_MARKER}"
            for output in STAGES[stage_name].outputs
        ]
        return [storage.fingerprint(self.spark, marker) for marker in success_markers]

    def _made_from(self, stage_name: str) -> list[str | None]:
        table_versions = [
            get_table_version(self.spark, self.data, table)
            for table in STAGES[stage_name].inputs
        ]
        upstream_stage = STAGES[stage_name].after
        if upstream_stage is None:
            return [
                f"now: {self.now.timestamp()}",
                *_get_source_version(self.spark, self.data),
            ]
        checkpoint = self._receipt(upstream_stage)
        if checkpoint is None:
            raise MissingInputError(
                f"stage {upstream_stage} must finish before {stage_name} can run"
            )
        return [f"{upstream_stage}: {checkpoint['run']}", *table_versions]
