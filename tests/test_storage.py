"""Tests for reading and writing tables."""

import csv
import tempfile
from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitecat.errors import CorruptInputError, MissingInputError, ConfigurationError
from sitecat.session import run_concurrently
from sitecat.sources import storage
from sitecat.sources.delimited import (
    read_text_columns,
    read_job_output,
    write_delimited,
)
from sitecat.sources.schemas import (
    CITY_CENTROIDS,
    CORRECTIONS,
    FACILITIES,
    OFFERS,
    SHIFTS,
)
from sitecat.sources.tables import Inputs, read_optional, read_table
from tests.support import assert_rows, load, read_csv, parse_utc

# Synthetic text that includes characters with special meaning in delimited formats.
TRICKY_TEXT = st.none() | st.text() | st.text(",;\"\\\r\n\t #\x00\ufeff'a")


@pytest.mark.parametrize("separator", [",", ";"])
@settings(max_examples=6, deadline=None)
@given(rows=st.lists(st.tuples(TRICKY_TEXT, TRICKY_TEXT), min_size=60, max_size=120))
def test_arbitrary_text_round_trips_through_csv(
    spark, tmp_path_factory, separator, rows
):
    path = tmp_path_factory.mktemp("delimited") / "table"
    df = spark.createDataFrame(rows, "a string, b string")
    assert write_delimited(df, str(path), separator) == len(rows)
    assert_rows(read_job_output(spark, str(path), df.schema, separator), rows)
    assert_rows(read_csv(path, separator), [(a or "", b or "") for a, b in rows])


@pytest.mark.parametrize("table", [SHIFTS, OFFERS], ids=lambda table: table.name)
def test_typed_values_round_trip_through_csv(spark, awkward, tmp_path, table):
    write_delimited(read_table(spark, awkward, table), f"{tmp_path}/table")
    assert_rows(
        read_job_output(spark, f"{tmp_path}/table", table.schema), load(awkward, table)
    )


def test_reads_sites_csv_with_column_aliases(spark, tmp_path):
    header = '\ufeff"Facility ID",Public Name,Latitude,City,Extra'
    lines = [header, '32.0,"Casa ""A"",\nSur",40.5,N/A,x', '7,B,"40,5", León,']
    (tmp_path / "raw_facilities.csv").write_text(
        "\r\n".join(lines), encoding="utf-8", newline=""
    )
    sites_df = read_table(spark, str(tmp_path), FACILITIES)
    assert sites_df.dtypes == [
        (column.name, column.dataType.simpleString()) for column in FACILITIES.schema
    ]
    assert_rows(
        sites_df.select(
            "id", "name", "address_latitude", "address_longitude", "address_city"
        ),
        [(32, 'Casa "A",\nSur', 40.5, None, None), (7, "B", None, None, " León")],
    )


def test_corrections_are_numbered_in_file_order(spark, tmp_path):
    header = "Nombre_Original ; Latitud_Corregida;Longitud_Corregida\n"
    (tmp_path / "2.csv").write_text(header + "b;3;4\n" + "a;;\n" * 3)
    (tmp_path / "1.csv").write_text(header + "z;1;2\n")
    corrections_df = read_table(
        spark, Inputs("elsewhere", {CORRECTIONS.name: str(tmp_path)}), CORRECTIONS
    )
    assert_rows(
        corrections_df.select("line_no", "nombre_original"), enumerate("zbaaa", start=1)
    )


def test_mixed_line_endings_blank_lines_and_unescaped_quotes_drop_no_rows(
    spark, tmp_path
):
    (tmp_path / "facilities.csv").write_bytes(
        b'id,name,,name\r\n1,A\n2,"B"\r\n\r\n3,5" pipe\n4\n5,E,x,y'
    )
    sites_df = read_table(spark, str(tmp_path), FACILITIES).select("id", "name")
    assert_rows(sites_df, [(1, "A"), (2, "B"), (3, '5" pipe'), (4, None), (5, "E")])


# The files are intentionally malformed.
@pytest.mark.parametrize(
    "files",
    [
        ['1,"A\n2,B\n3,C\n'],
        ['1,"A\n2,"B"\n'],
        ["1,A,too many\n"],
        ["1,A\n", "!name,id\nB,2\n"],
    ],
)
def test_rejects_malformed_files_that_would_lose_rows(spark, tmp_path, files):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(
            text[1:] if text.startswith("!") else f"id,name\n{text}"
        )
    with pytest.raises(CorruptInputError, match=r"[01]\.csv"):
        read_table(
            spark, Inputs("elsewhere", {FACILITIES.name: str(tmp_path)}), FACILITIES
        )


@pytest.mark.parametrize("name", ['plain, "quoted"', 'two\r\n\n"lines"\n'])
def test_large_file_is_read_in_parallel_and_preserves_row_order(
    spark, tmp_path, request, name
):
    request.getfixturevalue("settings")({"spark.sql.files.maxPartitionBytes": "20000"})
    with (tmp_path / "facilities_corrected_coords.csv").open("w", newline="") as file:
        rows = [(f"{name}{line_no}", 40, 2) for line_no in range(1, 3_001)]
        csv.writer(file, delimiter=";").writerows(
            [("Nombre_Original", "Latitud_Corregida", "Longitud_Corregida"), *rows]
        )
    corrections_df = read_table(spark, str(tmp_path), CORRECTIONS).select(
        "line_no", "nombre_original"
    )
    assert_rows(
        corrections_df, [(line_no, row[0]) for line_no, row in enumerate(rows, start=1)]
    )
    assert (
        "\n" in name or read_text_columns(spark, file.name).rdd.getNumPartitions() > 3
    )


def test_detects_semicolon_delimiter(spark, tmp_path):
    (tmp_path / "facilities.csv").write_text("id;name\n1;Norte, Sur\n")
    assert_rows(
        read_table(spark, str(tmp_path), FACILITIES).select("id", "name"),
        [(1, "Norte, Sur")],
    )


def test_reads_shifts_csv_with_mixed_timestamp_formats(spark, tmp_path):
    rows = [
        "1,2.0,2025-06-01 10:00:00+02:00,soon,,True,,,,1.0,",
        "2,,2025-06-01T08:00:00,,,False,,,,1.5,",
    ]
    (tmp_path / "shifts.csv").write_text("\n".join([",".join(SHIFTS.columns), *rows]))
    shifts_df = read_table(spark, str(tmp_path), SHIFTS)
    assert_rows(
        shifts_df.select(
            "facility_id",
            "start_time_utc",
            "finish_time_utc",
            "external_visible",
            "capacity",
        ),
        [
            (2, parse_utc("2025-06-01T08:00"), None, True, 1),
            (None, parse_utc("2025-06-01T08:00"), None, False, None),
        ],
    )


def test_missing_tables_use_defaults_or_raise(spark, tmp_path):
    assert read_optional(spark, str(tmp_path), OFFERS).isEmpty()
    assert read_optional(spark, str(tmp_path), CITY_CENTROIDS).count() == 55
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path), FACILITIES)
    with pytest.raises(MissingInputError):
        read_optional(spark, f"{tmp_path}/mistyped", OFFERS)
    with pytest.raises(MissingInputError):
        read_optional(
            spark, Inputs(str(tmp_path), {"offers": f"{tmp_path}/mistyped"}), OFFERS
        )


def test_overwrite_keeps_backup_and_failed_write_preserves_output(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    storage.write_parquet(spark.range(1), path)
    storage.write_parquet(
        spark.read.parquet(path).select((F.col("id") + 1).alias("id")), path
    )
    with pytest.raises(PySparkException):
        storage.write_parquet(
            spark.range(1).select(F.raise_error("stopped").cast("bigint").alias("id")),
            path,
        )
    assert_rows(spark.read.parquet(path), [(1,)])
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert_rows(spark.read.parquet(str(backup_path)), [(0,)])


def test_table_is_readable_after_interruption_between_renames(
    spark, tmp_path, stop_at_move
):
    def write_site(name: str) -> None:
        write_delimited(
            spark.range(1).withColumn("name", F.lit(name)), f"{tmp_path}/raw_facilities"
        )

    write_site("old")
    for move_index, expected in enumerate(["old", "new"]):
        with stop_at_move(move_index), pytest.raises(InterruptedError):
            write_site("new")
        assert_rows(
            read_table(spark, str(tmp_path), FACILITIES).select("name"), [(expected,)]
        )


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = storage.scratch_path(spark, "trial")
    assert path.startswith(
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_context_deletes_only_its_own_tables(spark):
    retained_df = storage.materialize(spark.range(1), "kept")
    with storage.short_lived_scratch(spark):
        temp_files = storage.materialize(spark.range(1), "passing").inputFiles()
    assert not any(storage.exists(spark, file) for file in temp_files)
    assert retained_df.count() == 1


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "sitecat.test.unset")
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert storage.scratch_path(spark, "trial").startswith(
        f"{tempfile.gettempdir()}/sitecat-"
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match=storage.CHECKPOINT_SETTING):
        storage.scratch_path(cluster_session, "trial")


def test_concurrent_actions_do_not_share_local_properties(spark):
    barrier = Barrier(2)

    def set_and_get_property(name: str) -> str:
        spark.sparkContext.setLocalProperty("sitecat.test.owner", name)
        barrier.wait(timeout=60)
        return spark.sparkContext.getLocalProperty("sitecat.test.owner")

    assert run_concurrently(
        spark, {name: partial(set_and_get_property, name) for name in "ab"}
    ) == {"a": "a", "b": "b"}
