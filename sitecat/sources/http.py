"""Send HTTP requests from Spark tasks.

This module imports nothing else from the package and is pickled by value with the tasks, so executors do not need
the package installed.
"""

import hashlib
import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple
from urllib import error, request
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Request:
    """An HTTP request. The URL, headers and body may hold credentials, so they are kept out of logs and tracebacks."""

    method: str
    url: str = field(repr=False)
    timeout_s: float
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    body: bytes | None = field(default=None, repr=False)


class Reply(NamedTuple):
    """An HTTP response. Both fields are None if no response was received."""

    status: int | None
    body: str | None

    @property
    def may_pass(self) -> bool:
        """Whether this is a retryable failure: no response, rate limiting (429) or a server error (5xx)."""
        return self.status is None or self.status == 429 or self.status >= 500


Transport = Callable[[Request], Reply]


def send(message: Request) -> Reply:
    """Send a request over the network. HTTP error statuses are returned rather than raised."""
    http_request = request.Request(
        message.url, data=message.body, method=message.method
    )
    for name, value in message.headers.items():
        http_request.add_unredirected_header(name, value)
    try:
        try:
            response = request.urlopen(http_request, timeout=message.timeout_s)
        except error.HTTPError as http_error:
            response = http_error
        with response:
            return Reply(
                response.status, response.read().decode("utf-8", errors="replace")
            )
    except (OSError, HTTPException):
        return Reply(None, None)


def with_retries(transport: Transport, retry_delays_s: Sequence[float]) -> Transport:
    """Wrap ``transport`` to retry transient failures, once after each delay in ``retry_delays_s``."""

    def send_with_retries(message: Request) -> Reply:
        response = transport(message)
        for delay_s in retry_delays_s:
            if not response.may_pass:
                break
            time.sleep(delay_s)
            response = transport(message)
        return response

    return send_with_retries


def read_journal(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the responses in the given journal directories as ``subject``, ``sent_at``, ``http_status`` and ``body``."""
    reader = spark.read.schema(
        "subject string, sent_at bigint, http_status int, body string"
    )
    return reader.json(list(paths), pathGlobFilter="*.json").withColumn(
        "sent_at", F.timestamp_micros("sent_at")
    )


class _Journal:
    """A response cache in a shared directory, with one small file per response, written as soon as it arrives."""

    def __init__(self, uri: str) -> None:
        self._files, self._folder = fs.FileSystem.from_uri(uri)
        self._files.create_dir(self._folder)

    def once(self, key: str, fetch_fn: Callable[[str], dict]) -> dict:
        """Return the cached entry for ``key``. On a cache miss, call ``fetch_fn`` and store its result."""
        path = f"{self._folder}/{hashlib.sha256(key.encode()).hexdigest()}.json"
        if self._files.get_file_info(path).is_file:
            with self._files.open_input_stream(path) as input_stream:
                return json.loads(input_stream.read())
        entry = fetch_fn(key)
        temp_path = f"{path}.{uuid4().hex}"
        with self._files.open_output_stream(temp_path) as output_stream:
            output_stream.write(json.dumps({"subject": key, **entry}).encode())
        self._files.move(temp_path, path)
        return entry


def fetch(
    df: DataFrame,
    key_col: str,
    build_request: Callable[[str], Request],
    transport: Transport,
    max_connections: int,
    request_interval_s: float = 0.0,
    journal_uri: str | None = None,
) -> DataFrame:
    """Send ``build_request(row[key_col])`` for each row, and add ``sent_at``, ``http_status`` and ``body``.

    At most ``max_connections`` requests are in flight, with a combined rate limit of one per ``request_interval_s``.
    With a journal, retried tasks and restarted jobs reuse the responses they have already received.
    The result is lazy and resends the requests on every evaluation, so write it out before using it.
    """
    response_schema = pa.schema(
        {"sent_at": pa.int64(), "http_status": pa.int32(), "body": pa.string()}
    )

    def send_throttled(key: str) -> dict:
        start_time = time.time()
        response = transport(build_request(key))
        time.sleep(
            max(0.0, start_time + request_interval_s * max_connections - time.time())
        )
        return {
            "sent_at": int(start_time * 1e6),
            "http_status": response.status,
            "body": response.body,
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        journal = _Journal(journal_uri) if journal_uri else None
        for batch in batches:
            arrow_schema = pa.unify_schemas([batch.schema, response_schema])
            for row in batch.to_pylist():
                response = (
                    journal.once(row[key_col], send_throttled)
                    if journal
                    else send_throttled(row[key_col])
                )
                # Responses can be large, so yield each one before sending the next request.
                yield pa.RecordBatch.from_pylist([row | response], arrow_schema)

    output_schema = f"{df.schema.toDDL()}, sent_at bigint, http_status int, body string"
    responses = df.repartition(max_connections, key_col).mapInArrow(
        fetch_partition, output_schema
    )
    return responses.withColumn("sent_at", F.timestamp_micros("sent_at"))
