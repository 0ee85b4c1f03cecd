"""Check reads of single files split across many tasks against Python's parsers. All file content is synthetic."""

import csv
import io
import json
import random
from functools import partial
from itertools import batched

import pyarrow.parquet as pq
import pytest

from sitecat.algorithms import ordering
from sitecat.errors import CorruptInputError, UnexpectedSchemaError
from sitecat.plans import geocoding, refresh, sites
from sitecat.session import run_concurrently
from sitecat.sources import splitting, storage
from sitecat.sources.delimited import read_text_columns
from sitecat.sources.reply_files import read_reply
from sitecat.sources.schemas import OFFERS
from tests import brute_force
from tests.awkward import SERVER_BODIES
from tests.support import assert_rows


@pytest.fixture
def tiny_splits(settings, monkeypatch):
    """Use ~5 KB splits and eight-fragment blocks so records cross their boundaries, and number rows in small slices."""
    settings({"spark.sql.files.maxPartitionBytes": "4999"})
    monkeypatch.setattr(splitting, "BLOCK_BITS", 3)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 300)


def random_csv_cell(rng: random.Random) -> str:
    def random_text(characters: list[str]) -> str:
        return "".join(rng.choices(characters, k=rng.randrange(5)))

    unquoted = ["a", "ñ", " ", '"', "\\"]
    quoted = ["b", '""', ";", "\\"]
    return rng.choice(
        [
            "",
            f"x{random_text(unquoted)}",
            f'"{random_text([*quoted, "\n", "\r\n"])}"',
            f'"{random_text(quoted)}"x{random_text(unquoted)}',
        ]
    )


def test_unescaped_quotes_and_multiline_cells_match_python_csv_reader(
    spark, tmp_path, tiny_splits
):
    rng = random.Random(1)
    lines = [
        ";".join([str(record_id), *(random_csv_cell(rng) for _ in range(3))])
        for record_id in range(2_000)
    ]
    # One cell spans entire splits, and each of its lines looks like a valid record.
    lines[700] = '700;"' + '1;""a"";b;c\n' * 1_200 + '";;'
    content = 'id;"two\nlines";c;d\r\n' + "".join(
        line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines
    )
    (tmp_path / "sheet.csv").write_bytes(content.encode())
    header, *expected = filter(
        None, csv.reader(io.StringIO(content, newline=""), delimiter=";")
    )
    assert (
        splitting.read_fragments(
            spark, f"{tmp_path}/sheet.csv", "\n"
        ).rdd.getNumPartitions()
        > 8
    )
    actual_df = read_text_columns(
        spark, f"{tmp_path}/sheet.csv", ";", position="record_no"
    )
    assert actual_df.columns == [*header, "record_no"]
    assert_rows(
        actual_df,
        [
            [*(cell or None for cell in cells), record_no]
            for record_no, cells in enumerate(expected, start=1)
        ],
    )


def test_sheet_import_casts_and_counts_records_and_other_jobs_accept_same_quoting(
    spark, tmp_path, reported
):
    content = 'Facility ID;Name;Latitude;Longitude;Note.es\n2.0;"Casa\n""A""";40.5;0;door 32" wide\n1;5" Sur;N/A;;\n'
    (tmp_path / "facilities.csv").write_text(content)
    (tmp_path / "coordinate_corrections.csv").write_text(
        'nombre_original;latitud_corregida;longitud_corregida;direccion\n5" Sur;41;1;"Mayor\n1"\n'
    )
    imported_df = sites.import_hand_edited_sheet(
        spark, sheet=f"{tmp_path}/facilities.csv", output=f"{tmp_path}/out"
    )
    assert imported_df.columns == [
        "record_no",
        "id",
        "name",
        "address_latitude",
        "address_longitude",
        "note.es",
    ]
    expected = [
        (1, 2, 'Casa\n"A"', 40.5, 0.0, 'door 32" wide'),
        (2, 1, '5" Sur', None, None, None),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/imported_sites"), expected)
    assert reported("import_hand_edited_sheet") == {"records": 2}
    assert_rows(
        sites.clean_sites(spark, str(tmp_path)).select("facility_id", "latitude"),
        [(1, 41.0), (2, 40.5)],
    )
    combined_df = geocoding.combine_corrections(spark, str(tmp_path))
    assert_rows(combined_df.select("facility_id", "direccion"), [(1, "Mayor\n1")])


@pytest.mark.parametrize("separator", ["\t", "|", "^"])
def test_import_handles_custom_separator_and_record_no_column_collision(
    spark, tmp_path, separator
):
    (tmp_path / "sheet.txt").write_text(
        'id;name;Record No\n1;"a;\n,b";5" x\n'.replace(";", separator)
    )
    imported_df = sites.import_hand_edited_sheet(
        spark, sheet=f"{tmp_path}/sheet.txt", separator=separator
    )
    assert imported_df.columns == ["record_no", "id", "name", "extra_record_no"]
    assert_rows(imported_df, [(1, 1, f"a{separator}\n,b", '5" x')])


@pytest.mark.parametrize("limit", [2**20, 50], ids=["gathered", "too_long_to_gather"])
def test_unterminated_quoted_cell_raises_descriptive_error(
    spark, tmp_path, monkeypatch, tiny_splits, limit
):
    monkeypatch.setattr(splitting, "MAX_RECORD_BYTES", limit)
    (tmp_path / "sheet.csv").write_text('id;name\n1;"Open\n' + "2;Swallowed\n" * 40)
    with pytest.raises(CorruptInputError, match=r"sheet\.csv .* never closed"):
        sites.import_hand_edited_sheet(
            spark, sheet=f"{tmp_path}/sheet.csv", output=f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def make_response(body: str) -> dict:
    return {"response_id": 1, "dataset": OFFERS.name, "http_status": 200, "body": body}


def brute_force_ingest(body: str) -> list[list]:
    return [
        list(row.values())[1:]
        for row in brute_force.ingest([make_response(body)], OFFERS)
    ]


@pytest.mark.parametrize("indent", [None, "\t"], ids=["one_line", "indented"])
@pytest.mark.parametrize("shape", ["record_list", "tabular"])
def test_response_file_split_across_tasks_preserves_record_numbers(
    spark, tmp_path, tiny_splits, shape, indent
):
    rng = random.Random(2)

    def random_text() -> str:
        return "".join(
            rng.choices([*'"\\[]{},: ñ🩺\n', "},{", "],[", '"],["'], k=rng.randrange(8))
        )

    names = ["ID", "Job Description", "Tags"]
    rows = [
        [
            offer_id,
            random_text(),
            rng.choice([None, [[random_text()], {random_text(): {}}], {"a": [[]]}]),
        ]
        for offer_id in range(900)
    ]
    # One string spans entire splits, and its content looks like a sequence of records.
    rows[300][1] = '{"id":1},[2,3],' * 900
    columns = [{"display_name": name, "ref": ["field", [1]]} for name in names]
    table = {
        "before": [[1], [2]],
        "rows": rows,
        "cols": columns,
        "more": {"a": [], "b": [[3]]},
        "after": [[4], [5], 6],
    }
    payload = (
        {"data": table}
        if shape == "tabular"
        else [dict(zip(names, row)) for row in rows]
    )
    body = json.dumps(payload, indent=indent, ensure_ascii=bool(indent))
    (tmp_path / "reply.json").write_text(
        f"\ufeff \n{body}\r\n" if indent else body, encoding="utf-8"
    )
    assert (
        splitting.read_fragments(
            spark, f"{tmp_path}/reply.json", "]"
        ).rdd.getNumPartitions()
        > 8
    )
    actual_df = read_reply(spark, f"{tmp_path}/reply.json", OFFERS)
    assert_rows(actual_df.drop("extras"), brute_force_ingest(body))
    tags = dict(actual_df.select("id", "extras.tags").collect())
    assert {offer_id: json.loads(tags[offer_id] or "null") for offer_id in tags} == {
        row[0]: row[2] for row in rows
    }


def test_flat_records_are_not_copied_for_reassembly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "_shared_folder", lambda _: f"{tmp_path}/scratch")
    rng = random.Random(3)
    body = json.dumps(
        [
            {"id": offer_id, "job_description": rng.randbytes(200).hex()}
            for offer_id in range(2_000)
        ]
    )
    (tmp_path / "reply.json").write_text(body)
    assert_rows(
        read_reply(spark, f"{tmp_path}/reply.json", OFFERS).drop("extras"),
        brute_force_ingest(body),
    )
    # Hex digits compress to half their size and are stored twice: as fragments and as typed records.
    assert sum(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    ) < 1.25 * len(body)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.rglob("parts-*/*.parquet")
        )
        == 2
    )


@pytest.mark.parametrize(
    "max_words", [splitting.MAX_BROADCAST_WORDS, 0], ids=["broadcast", "shuffled"]
)
def test_flat_and_nested_record_numbers_are_preserved_in_multiword_blocks(
    spark, tmp_path, monkeypatch, max_words
):
    monkeypatch.setattr(splitting, "BLOCK_BITS", 8)
    monkeypatch.setattr(splitting, "MAX_BROADCAST_WORDS", max_words)
    rng = random.Random(4)
    variants = [
        {},
        {},
        {},
        {"tags": {"a": {}}},
        {"job_description": "}"},
        {"job_description": "}" * 150},
    ]
    body = json.dumps(
        [{"id": offer_id} | rng.choice(variants) for offer_id in range(600)]
    )
    (tmp_path / "reply.json").write_text(body)
    assert_rows(
        read_reply(spark, f"{tmp_path}/reply.json", OFFERS).drop("extras"),
        brute_force_ingest(body),
    )


def test_file_validation_matches_stored_response_validation(spark, tmp_path):
    bodies = [
        *SERVER_BODIES[1:],
        '[{"id":1},{"id":2},]',
        '[{"id":1},{"id":NaN}]',
        '[{"id":1}{"id":2}]',
        '[{},{"a":"}]',
    ]
    bodies += [
        '{"data":{"cols":[],"rows":[[],[]],"x":{"a":[],[]:1}}}',
        '{"data":{"rows":[[1]],"cols":[],"rows":[]}}',
    ]

    def assert_matches_reference(index: int) -> None:
        (tmp_path / f"{index}.json").write_text(bodies[index], encoding="utf-8")
        outcome = brute_force.classify_response(make_response(bodies[index]))[0]
        try:
            assert_rows(
                read_reply(spark, f"{tmp_path}/{index}.json", OFFERS).drop("extras"),
                brute_force_ingest(bodies[index]),
            )
            assert outcome in ("record_list", "tabular"), bodies[index]
        except CorruptInputError as error:
            assert outcome == (
                "unexpected" if isinstance(error, UnexpectedSchemaError) else "bad_json"
            ), bodies[index]

    for indices in batched(range(len(bodies)), 8):
        run_concurrently(
            spark,
            {index: partial(assert_matches_reference, index) for index in indices},
        )
