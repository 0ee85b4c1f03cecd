"""Read and write a tokenized corpus as plane-compressed files.

A token folder contains ``shards``, files encoded with ``plane_format``, and ``documents``, a Parquet index
of each document's location. Every task attempt writes a uniquely named file, and Spark commits the index
rows of only one attempt. A retried or speculative task may therefore leave an orphaned file, but cannot
corrupt the output.
"""

from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join, repartition_by_keys
from sitecat.algorithms.ordering import OrderedRows
from sitecat.errors import ConfigurationError
from sitecat.llm.documents import ROW_KEY_COLUMNS, valid_utf8_text, row_key
from sitecat.llm.execution import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    store,
)
from sitecat.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from sitecat.llm.tokenizing import Encoder, Encoding
from sitecat.sources import storage

# Token ids per range when splitting a shard across read tasks, and per batch returned to Spark.
IDS_PER_RANGE = 2**20
IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    encoding: Encoding,
    path: str,
    block_ids: int = 2**16,
    plane_bits: int = 8,
) -> None:
    """Overwrite the token folder at ``path`` with the token ids of all documents, sorted by ascending ``doc_id``.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. The largest token id determines the plane count.

    Null or empty text is stored as just the end-of-document id, and long texts may span multiple blocks.
    Every row is written, including duplicates. Ties on ``doc_id`` are broken by a hash of the text, and
    null ids sort last. Other columns are ignored. An empty DataFrame produces a folder with no shards.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ConfigurationError("planes have 1 or 8 bits, and blocks at least one id")
    layout = PlaneLayout(
        block_ids,
        plane_bits,
        -(-max(encoding.largest_id.bit_length(), 1) // plane_bits),
    )
    texts = docs.select(
        *row_key(), F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    )
    sorted_docs = (
        texts.repartitionByRange(*ROW_KEY_COLUMNS)
        .sortWithinPartitions(*ROW_KEY_COLUMNS)
        .drop(*ROW_KEY_COLUMNS)
    )
    with storage.replacing(docs.sparkSession, path) as folder:
        shards_uri = storage.to_uri(docs.sparkSession, f"{folder}/shards")
        doc_locations = store(
            _write_shards(sorted_docs, encoding, layout, shards_uri), "placed"
        )
        shard_sizes = doc_locations.groupBy("shard").agg(
            F.sum("n_tokens").alias("size")
        )
        running_totals = (
            OrderedRows(shard_sizes, [], ["shard"])
            .running_sum("total", F.col("size"))
            .to_frame()
        )
        base_offsets = store(
            running_totals.select(
                "shard", (F.col("total") - F.col("size")).alias("base")
            ),
            "bases",
        )
        start = (F.col("base") + F.col("offset")).alias("start")
        doc_index = skew_safe_join(doc_locations, base_offsets, "shard").select(
            "doc_id", start, "n_tokens", "shard", "offset"
        )
        doc_index.write.parquet(f"{folder}/documents")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary, with four little-endian bytes per token. If ``doc_ids``, a DataFrame with a ``doc_id``
    column, is given, only those documents are returned and only their chunks are read.
    """
    shards_uri = storage.to_uri(spark, f"{path}/shards")
    doc_index = spark.read.parquet(f"{path}/documents")
    if doc_ids is not None:
        doc_index = skew_safe_join(
            doc_index, doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"
        )

    def read_shards(batches: Batches) -> Batches:
        filesystem, folder = _resolve_file_system(shards_uri)
        for batch in batches:
            for rows in _split_by_label(
                batch, batch["shard"].dictionary_encode().indices.to_numpy()
            ):
                with filesystem.open_input_file(
                    f"{folder}/{rows['shard'][0].as_py()}"
                ) as stream:
                    yield from _read_documents(PlaneReader(stream), rows)

    partitioned_index = repartition_by_keys(
        doc_index.withColumn("range", F.floor(F.col("offset") / IDS_PER_RANGE)),
        "shard",
        "range",
    )
    sorted_index = partitioned_index.sortWithinPartitions("shard", "offset")
    return map_batches(
        sorted_index, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shards(
    sorted_docs: DataFrame, encoding: Encoding, layout: PlaneLayout, shards_uri: str
) -> DataFrame:
    """Write one shard per partition and return each document's location. Shard names sort in partition order."""

    def write_shard(batches: Batches) -> Batches:
        batch = next(batches, None)
        if batch is None:
            return
        filesystem, folder = _resolve_file_system(shards_uri)
        filesystem.create_dir(folder)
        shard_name = f"{TaskContext.get().partitionId():010d}-{uuid4().hex[:12]}.planes"
        encoder = Encoder(encoding)
        with filesystem.open_output_stream(f"{folder}/{shard_name}") as stream:
            writer = PlaneWriter(stream, layout)
            while batch is not None:
                ids, offsets = encoder.encode(batch["text"])
                columns = [
                    batch["doc_id"],
                    np.diff(offsets),
                    pa.repeat(shard_name, len(batch)),
                    writer.count + offsets[:-1],
                ]
                writer.append(ids)
                yield pa.record_batch(
                    columns, ["doc_id", "n_tokens", "shard", "offset"]
                )
                batch = next(batches, None)
            writer.finish()

    return map_batches(
        sorted_docs,
        write_shard,
        "doc_id long, n_tokens long, shard string, offset long",
    )


def _read_documents(reader: PlaneReader, doc_locations: pa.RecordBatch) -> Batches:
    for rows in _split_by_label(
        doc_locations, np.cumsum(doc_locations["n_tokens"]) // IDS_PER_BATCH
    ):
        lengths = rows["n_tokens"].to_pylist()
        ids = np.concatenate(
            list(map(reader.read, rows["offset"].to_pylist(), lengths))
        )
        yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
            "ids", to_binary_array(ids, lengths_to_offsets(lengths))
        )


def _split_by_label(
    rows: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with the same label. Labels must be non-negative."""
    bounds = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
    return (rows[start:stop] for start, stop in pairwise(bounds.tolist()))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    scheme, location = uri.split(":", 1)
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
