import pytest

from sitecat import cli
from sitecat.jobs import JOBS
from sitecat.plans import publishing, refresh
from sitecat.sources.schemas import FACILITIES, SHIFTS
from tests.support import assert_rows, make_open_shift, read_csv, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
        assert name in capsys.readouterr().out


def test_input_bounding_box_and_output_options(tmp_path):
    (tmp_path / "pull.csv").write_text(
        "id,name,latitude,longitude\n1,Paris,48.9,2.4\n2,Lugo,43.0,-7.6\n"
    )
    arguments = [
        "--data",
        str(tmp_path),
        "--input",
        f"facilities={tmp_path}/pull.csv",
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["clean_sites", *arguments, "--box", "45,50,-5,8"]) == 0
    assert [
        row["facility_name"] for row in read_csv(tmp_path / "processed_facilities")
    ] == ["Paris"]


def test_flags_and_timestamps_are_passed_to_job(spark, tmp_path):
    data = write_tables(
        tmp_path,
        {
            FACILITIES: [{"id": 1}, {"id": 2}],
            SHIFTS: [make_open_shift(1, "2025-06-01")],
        },
    )
    flags = ["--with-shifts", "--no-with-offers"]
    command = [
        "filter_sites_by_openings",
        "--data",
        data,
        *flags,
        "--save",
        f"{data}/shown",
    ]
    cli.main([*command, "--now", "2025-06-01T01:59+02:00"])
    assert_rows(spark.read.parquet(f"{data}/shown"), [(1, 1, 0, 0, 0)])
    cli.main(command)
    assert spark.read.parquet(f"{data}/shown").isEmpty()


def test_missing_input_or_setting_returns_nonzero_exit_code(tmp_path, caplog):
    assert (
        cli.main(["full_refresh", "--data", str(tmp_path), "--output", str(tmp_path)])
        == 1
    )
    (tmp_path / "settings").write_text(
        "# made up for the test\nSITECAT_SERVER_URL='https://reports.example'\n"
    )
    assert cli.main(["check_server_access", "--env-file", f"{tmp_path}/settings"]) == 1
    assert "needs an API key" in caplog.text


def test_rerun_resumes_interrupted_refresh_and_restarts_completed_one(
    awkward, tmp_path, monkeypatch, reported
):
    def run_and_get_skip_flags() -> list[bool]:
        assert (
            cli.main(["full_refresh", "--data", awkward, "--output", str(tmp_path)])
            == 0
        )
        return [reported(f"full_refresh {name}")["skipped"] for name in refresh.STAGES]

    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "RecordTables", interrupt)
        run_and_get_skip_flags()
    assert run_and_get_skip_flags() == [True, True, False]
    assert run_and_get_skip_flags() == [False, False, False]


def test_sheet_is_imported_published_and_read_from_catalog(spark, tmp_path):
    (tmp_path / "sheet.txt").write_text('ID;Name\n7;5" Sur\n')
    publish_args = [
        "--save",
        f"{tmp_path}/editions",
        "--publish",
        "from_the_shell.facilities",
    ]
    command = [
        "import_hand_edited_sheet",
        "--sheet",
        f"{tmp_path}/sheet.txt",
        "--output",
        str(tmp_path),
    ]
    assert cli.main([*command, *publish_args]) == 0
    command = [
        "site_opening_counts",
        "--data",
        str(tmp_path),
        "--database",
        "from_the_shell",
    ]
    assert cli.main([*command, "--save", f"{tmp_path}/counts"]) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/counts"), [(7, '5" Sur', 0, 0, 0, 0)])
