"""Unoptimized pure-Python reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from itertools import zip_longest
from zoneinfo import ZoneInfo

from sitecat.defaults import PULL_TIME
from sitecat.functions.text import MISSING_TOKENS
from sitecat.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    INT,
    SHIFTS,
    TEXT,
    TableSpec,
)
from sitecat.sources.site_files import HEADER_ALIASES


class JsonMembers(tuple):
    """A JSON object as (name, value) pairs, preserving order and duplicate keys."""


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def _normalize_name(name: str) -> str:
    return name.lower().replace(" ", "_")


def _get_member(value: object, name: str) -> object:
    return dict(value).get(name) if isinstance(value, JsonMembers) else None


def classify_response(
    response: dict,
) -> tuple[str, list[str], list[JsonMembers] | None]:
    """Return the outcome, field names and records of a response."""
    if response["http_status"] != 200:
        return "http_error", [], None
    text = response["body"] or ""
    try:
        body = json.loads(
            text,
            object_pairs_hook=JsonMembers,
            parse_float=Decimal,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return "bad_json", [], None
    if isinstance(body, list) and all(isinstance(entry, JsonMembers) for entry in body):
        return "record_list", [name for entry in body for name, _ in entry], body
    rows, columns = (
        _get_member(_get_member(body, "data"), name) for name in ("rows", "cols")
    )
    if isinstance(rows, list) and isinstance(columns, list):
        names = [_get_member(column, "display_name") for column in columns]
        rows_match_header = all(
            isinstance(row, list) and len(row) == len(names) for row in rows
        )
        if rows_match_header and all(isinstance(name, str) for name in names):
            return (
                "tabular",
                names,
                [JsonMembers(zip(names, row, strict=True)) for row in rows],
            )
    return "unexpected", [], None


def parse_timestamp(value: object) -> datetime | None:
    pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    )
    if not isinstance(value, str) or not re.fullmatch(pattern, value):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _typed(value: object, data_type: object) -> object:
    if data_type == TEXT:
        return str(value) if type(value) in (str, int) else None
    if data_type == BOOLEAN:
        return value if type(value) is bool else None
    if data_type == TIMESTAMP:
        return parse_timestamp(value)
    if not re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", str(value)):
        return None
    number = Decimal(value)
    if data_type == DOUBLE:
        return float(number) if math.isfinite(number) else None
    limit = 2**31 if data_type == INT else 2**63
    return int(number) if -limit <= number < limit and number == int(number) else None


def _pulled(responses: list[dict], table: TableSpec) -> list[tuple[dict, dict]]:
    return [
        (
            {"response_id": response["response_id"], "record_no": record_no},
            {_normalize_name(k): v for k, v in entry},
        )
        for response in responses
        if response["dataset"] == table.name
        for record_no, entry in enumerate(classify_response(response)[2] or [], start=1)
    ]


def ingest(responses: list[dict], table: TableSpec) -> list[dict]:
    def coalesce_aliases(fields: dict, name: str) -> object:
        return next(
            (
                fields[key]
                for key in table.spellings.get(name, [name])
                if fields.get(key) is not None
            ),
            None,
        )

    return [
        record_key
        | {
            column.name: _typed(coalesce_aliases(fields, column.name), column.dataType)
            for column in table.schema
        }
        for record_key, fields in _pulled(responses, table)
    ]


def is_available(shift: dict) -> bool:
    upcoming = (
        shift["start_time_utc"] is not None and shift["start_time_utc"] > PULL_TIME
    )
    return (
        shift["status"] == "PUBLISHED"
        and shift["external_visible"] is True
        and upcoming
    )


def format_madrid_time(timestamp: datetime | None) -> str:
    return (
        f"{timestamp.astimezone(ZoneInfo('Europe/Madrid')):%d %b %Y, %H:%M (%Z)}"
        if timestamp
        else "N/A"
    )


def format_shift_times(responses: list[dict]) -> list[tuple]:
    def format_time(value: object) -> str:
        return (
            value
            if isinstance(value, str) and not parse_timestamp(value)
            else format_madrid_time(parse_timestamp(value))
        )

    return [
        (
            *record_key.values(),
            format_time(fields.get("start_time_utc")),
            format_time(fields.get("finish_time_utc")),
        )
        for record_key, fields in _pulled(responses, SHIFTS)
    ]


def schema_drift(responses: list[dict]) -> list[tuple]:
    fetch_times = defaultdict(list)
    spellings = defaultdict(set)
    responses_with_fields = defaultdict(int)
    for response in responses:
        dataset = response["dataset"]
        names = classify_response(response)[1]
        responses_with_fields[dataset] += bool(names)
        for name in names:
            spellings[dataset, _normalize_name(name)].add(name)
        for field in set(map(_normalize_name, names)):
            fetch_times[dataset, field].append(response["fetched_at"])
    return [
        (
            *key,
            len(times),
            responses_with_fields[key[0]] - len(times),
            sorted(spellings[key]),
            min(times),
            max(times),
        )
        for key, times in fetch_times.items()
    ]


def parse_file_records(file: dict) -> list[list[str]] | None:
    """Return the header and records of a site file, or None if it cannot be parsed."""
    text = file["content"].removeprefix("\ufeff")
    separator = file["sep"]
    unquoted_parts = text.split('"')[0:-1:2]
    if separator not in (",", ";") or any(
        part and part[-1] not in (separator, "\n") for part in unquoted_parts
    ):
        return None
    # Replace lone carriage returns with a placeholder, since the csv module treats them as line endings.
    lines = io.StringIO(re.sub(r"\r(?!\n)", "\ue000", text), newline="")
    try:
        parsed = list(csv.reader(lines, delimiter=separator, strict=True))
    except csv.Error:
        return None
    return [
        [cell.replace("\ue000", "\r") for cell in record] for record in parsed if record
    ]


def file_cells(files: list[dict]) -> list[tuple]:
    cells = []
    for file in files:
        header, *records = parse_file_records(file) or [[]]
        for record_no, record in enumerate(records, start=1):
            values = [None if cell in MISSING_TOKENS else cell for cell in record]
            if len(values) <= len(header):
                cells += [
                    (
                        file["file_id"],
                        record_no,
                        column_no,
                        _normalize_name(name.strip(" ")),
                        value,
                    )
                    for column_no, (name, value) in enumerate(
                        zip_longest(header, values), start=1
                    )
                ]
    return cells


def standardize_sites(files: list[dict]) -> list[tuple]:
    cells_by_record = defaultdict(list)
    for file_id, record_no, _, name, cell in file_cells(files):
        cells_by_record[file_id, record_no].append((name, cell))

    def parse_float(cell: str | None) -> float | None:
        return (
            float(cell)
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell or "")
            else None
        )

    sites = []
    for key, cells in cells_by_record.items():
        site_id, *texts, latitude, longitude = (
            next(
                (
                    cell
                    for alias in aliases
                    for name, cell in cells
                    if name == alias and cell
                ),
                None,
            )
            for aliases in HEADER_ALIASES.values()
        )
        display_texts = [text or "N/A" for text in texts]
        sites.append(
            (
                *key,
                (site_id or "").removesuffix(".0"),
                *display_texts,
                parse_float(latitude),
                parse_float(longitude),
            )
        )
    return sites


def repair_mojibake(text: str | None) -> str | None:
    if text and set(text) & set("ÃâÂÑñ"):
        for codec in ("latin-1", "cp1252"):
            raw = text.encode(codec, errors="ignore")
            if len(raw) == len(text) and raw.decode(errors="ignore").encode() == raw:
                return raw.decode()
    return text


def great_circle_metres(a: tuple[float, float], b: tuple[float, float]) -> int:
    """Compute the great-circle distance from the chord length between two unit vectors."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return math.floor(
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
        + 0.5
    )


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def connected_components(nodes: list, edges: list[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
