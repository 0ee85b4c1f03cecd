"""Read a saved reporting server response of any size in parallel, in record-list or tabular format.

The file is split after every bracket that closes a value at record depth. Almost every segment is then a comma
followed by one record, which its task parses strictly. The few remaining segments hold the *envelope*: the JSON
around the records. Replacing each run of consecutive records with placeholders leaves a small JSON document, which
is used to check that the file is complete, identify the run that holds the data, and read the column names.
"""

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.errors import CorruptInputError, UnexpectedSchemaError
from sitecat.functions.columns import (
    evaluate_once,
    make_struct,
    with_column_no_pushdown,
)
from sitecat.functions.json_values import parse_tokens
from sitecat.sources import splitting, storage
from sitecat.sources.responses import (
    extract_field_tokens,
    normalize_names_reversed,
    cast_fields,
)
from sitecat.sources.schemas import TableSpec

# The envelope is collected to the driver, so its segment count and size are capped.
MAX_ENVELOPE_SEGMENTS = 1_000
MAX_ENVELOPE_BYTES = 2**26

_JSON_WHITESPACE = " \t\r\n"
_PEEK_BYTES = 2**16
_SENTINEL = uuid4().hex
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]')


@dataclass(frozen=True)
class _RecordFormat:
    """A record's opening and closing brackets, its nesting depth, and the schema used to parse it."""

    opener: str
    closer: str
    depth: int
    schema: str


_RECORD_LIST = _RecordFormat("{", "}", 1, "map<string, string>")
_TABULAR = _RecordFormat("[", "]", 3, "array<string>")


@dataclass(frozen=True)
class _Envelope:
    """The segment numbers of the ``records``. ``begins`` maps each run's first segment to the offset of its value."""

    records: range
    header: list[str] | None
    begins: dict[int, int]
    last_segment: int


def read_reply(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read a UTF-8 JSON file into a materialized DataFrame of ``record_no``, the typed columns, and ``extras``.

    Records are numbered from 1 in file order and parsed exactly like those of a stored response. Raises
    ``CorruptInputError`` if the file is not one complete JSON value, and ``UnexpectedSchemaError`` if it matches
    neither format.
    """
    record_format = _detect_record_format(spark, path)
    fragments = splitting.read_fragments(spark, path, record_format.closer)
    segments = splitting.assemble_records(
        fragments,
        _parser_state_transition(record_format),
        record_format.closer,
        record_format.depth,
    )
    envelope = _read_envelope(
        _collect_envelope_segments(segments, record_format, path), record_format, path
    )
    parsed = storage.materialize(
        _parse_segments(segments, envelope, record_format, table),
        "reply",
        compression="zstd",
    )
    is_record = F.col("record_no").between(1, len(envelope.records))
    malformed_count, wrong_length_count = parsed.agg(
        F.count_if(F.col("fits").isNull()), F.count_if(is_record & ~F.col("fits"))
    ).first()
    if malformed_count:
        raise CorruptInputError(
            f"{path} is malformed in {malformed_count} of its records"
        )
    if wrong_length_count:
        raise UnexpectedSchemaError(
            f"{path} has {wrong_length_count} rows that are not as long as its columns"
        )
    return parsed.filter(is_record).drop("fits")


def _detect_record_format(spark: SparkSession, path: str) -> _RecordFormat:
    size = storage.file_size(spark, path)
    if not size:
        raise CorruptInputError(f"{path} is empty, or is no file")
    chunks = (
        storage.read_bytes(spark, path, start, _PEEK_BYTES)
        for start in range(0, size, _PEEK_BYTES)
    )
    leading_bytes = next(
        filter(
            None,
            (chunk.lstrip(f"\ufeff{_JSON_WHITESPACE}".encode()) for chunk in chunks),
        ),
        b"",
    )
    record_format = _RECORD_LIST if leading_bytes.startswith(b"[") else _TABULAR
    # Check the last byte directly, because a trailing delimiter cannot be detected from the fragments.
    if storage.read_bytes(spark, path, size - 1, 1) == record_format.closer.encode():
        raise CorruptInputError(f"{path} is cut off or malformed at its end")
    return record_format


def _parser_state_transition(record_format: _RecordFormat) -> Column:
    """Build a fragment's parser state transition. Each bracket is quoted in exactly one of the two start states."""

    def depth_change(symbols: Column) -> Column:
        return F.length(F.translate(symbols, "]}", "")) - F.length(
            F.translate(symbols, "[{", "")
        )

    def build_transition(symbols: Column) -> Column:
        quote_parity = (
            F.length(symbols) - F.length(F.replace(symbols, F.lit('"')))
        ) % 2
        unquoted_change = depth_change(F.regexp_replace(symbols, r'"[^"]*+"?', ""))
        return F.array(
            splitting.state(quote_parity, unquoted_change),
            splitting.state(1 - quote_parity, depth_change(symbols) - unquoted_change),
        )

    # A pair of quotes with no bracket between them has no effect in either start state, so it can be dropped.
    symbols = F.regexp_replace(
        "text", r'(?s)(?:[^"\[\]{}\\]++|\\.|"(?:[^"\[\]{}\\]++|\\.)*+")++', ""
    )
    return evaluate_once(
        F.concat(symbols, F.lit(record_format.closer)), build_transition
    )


def _collect_envelope_segments(
    segments: DataFrame, record_format: _RecordFormat, path: str
) -> list[tuple[int, str]]:
    """Collect, in order, the number and text of each segment that is not just a comma and a record."""
    is_envelope = (F.col("record_no") == 1) | ~F.col("text").rlike(
        rf"\A[{_JSON_WHITESPACE}]*+,[{_JSON_WHITESPACE}]*+\{record_format.opener}"
    )
    segment_count, total_bytes, invalid_utf8_count = segments.agg(
        F.count_if(is_envelope),
        F.sum(F.when(is_envelope, F.octet_length("text"))),
        F.count_if(~F.is_valid_utf8("text")),
    ).first()
    if invalid_utf8_count or not segment_count:
        raise CorruptInputError(f"{path} holds no UTF-8 text")
    if segment_count > MAX_ENVELOPE_SEGMENTS or total_bytes > MAX_ENVELOPE_BYTES:
        raise UnexpectedSchemaError(
            f"{path} has too much beside its records to be a reply"
        )
    return sorted(segments.filter(is_envelope).select("record_no", "text").collect())


def _read_envelope(
    envelope_segments: list[tuple[int, str]], record_format: _RecordFormat, path: str
) -> _Envelope:
    offsets, runs, json_parts = {}, {}, []
    for (segment_no, text), (next_segment_no, _) in pairwise(envelope_segments):
        offsets[segment_no], runs[segment_no] = _find_last_open_bracket(text), range(
            segment_no, next_segment_no
        )
        json_parts += [
            text[: offsets[segment_no]],
            json.dumps(_placeholders_for_run(runs[segment_no]))[1:-1],
        ]
    try:
        document = json.loads(
            "".join([*json_parts, envelope_segments[-1][1]]),
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError) as error:
        raise CorruptInputError(f"{path} is cut off or malformed") from error
    rows, header = (
        (document, None)
        if record_format is _RECORD_LIST
        else _extract_rows_and_header(document)
    )
    for record_range in (range(0), *runs.values()):
        if rows == _placeholders_for_run(record_range):
            return _Envelope(record_range, header, offsets, envelope_segments[-1][0])
    raise UnexpectedSchemaError(
        f"{path} is neither a list of records nor a table of rows and named columns"
    )


def _placeholders_for_run(run: range) -> list[list]:
    """Return placeholders for a run of values. Two suffice: they are valid JSON exactly where more would be."""
    return [[_SENTINEL, segment_no] for segment_no in run[:2]]


def _find_last_open_bracket(text: str) -> int:
    open_offsets = [0]
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            open_offsets.append(token.start())
        elif token[0] in "]}" and len(open_offsets) > 1:
            open_offsets.pop()
    return open_offsets[-1]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _extract_rows_and_header(document: object) -> tuple[object, list[str] | None]:
    """Return a tabular response's rows and column names, or (None, None) unless every column has a name."""

    def get_field(value: object, name: str) -> object:
        return value.get(name) if isinstance(value, dict) else None

    rows, columns = (
        get_field(get_field(document, "data"), name) for name in ("rows", "cols")
    )
    header = (
        [get_field(column, "display_name") for column in columns]
        if isinstance(columns, list)
        else [None]
    )
    return (
        (rows, header)
        if all(isinstance(name, str) for name in header)
        else (None, None)
    )


def _parse_segments(
    segments: DataFrame,
    envelope: _Envelope,
    record_format: _RecordFormat,
    table: TableSpec,
) -> DataFrame:
    """Parse and cast each segment's last value. ``fits`` is null for invalid JSON and false for a wrong length."""
    segment_no = F.col("record_no")
    text = F.col("text")
    offset_map = F.create_map(
        *[
            F.lit(part).cast("bigint")
            for entry in envelope.begins.items()
            for part in entry
        ]
    )
    offset = F.coalesce(
        F.try_element_at(offset_map.cast("map<bigint,int>"), segment_no),
        F.instr(text, ","),
    )
    tokens = parse_tokens(
        F.concat(F.substr(text, offset + 1), F.lit(record_format.closer)),
        record_format.schema,
    )
    parsed = with_column_no_pushdown(
        segments.filter(segment_no < envelope.last_segment), "tokens", tokens
    )
    if envelope.header is None:
        names_and_values = make_struct(
            names=normalize_names_reversed(F.map_keys("tokens")),
            values=F.map_values("tokens"),
        )
        parsed = parsed.select(segment_no, F.inline(F.array(names_and_values)))
    else:
        names = F.lit(
            [name.lower().replace(" ", "_") for name in reversed(envelope.header)]
        ).cast("array<string>")
        parsed = parsed.select(
            segment_no, names.alias("names"), F.col("tokens").alias("values")
        )
    return parsed.select(
        (segment_no - envelope.records.start + 1).alias("record_no"),
        (F.array_size("values") == F.array_size("names")).alias("fits"),
        *extract_field_tokens(table, table.columns),
    ).select("record_no", "fits", *cast_fields(table), "extras")
