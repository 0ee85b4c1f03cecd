import io
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from sitecat.errors import ConfigurationError
from sitecat.llm import tokenizing
from sitecat.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from sitecat.llm.queries import stored_tokens
from sitecat.llm.token_files import read_token_files, write_token_files
from sitecat.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    load_encoding,
    vocabulary_path,
)
from tests.llm.corpus import to_dataframe, make_edge_case_documents
from tests.support import assert_rows, records

WORD_BPE_FILE = "word_bpe_49k.json"


def write_token_stream(ids: list[int], layout: PlaneLayout) -> io.BytesIO:
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for batch in np.array_split(np.array(ids, TOKEN_ID_DTYPE), 3):
        writer.append(batch)
    writer.finish()
    return stream


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(
    spark, whole_text_ids, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2_000)
    encoder = Encoder(
        load_encoding(spark, vocabulary_path(name), end_id=2, by_word=True)
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.text(
                "aBs'1.,!é日Σ   \n\n\t\r\x1c\x85\u00a0\u2003\u3000\u0301😀", max_size=30
            ),
            max_size=8,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
            [*whole_text_ids(name, text), 2] for text in texts
        ]

    assert_ids_match()


def test_per_word_encoding_rejects_tokenizer_with_cross_word_merges(spark, tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "e": 2, ",": 3, "e,": 4}, [("e", ",")])).save(
        str(tmp_path / "joins.json")
    )
    assert load_encoding(spark, tmp_path / "joins.json", end_id=9).largest_id == 9
    with pytest.raises(ConfigurationError):
        load_encoding(spark, tmp_path / "joins.json", end_id=9, by_word=True)


@given(
    st.lists(st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_arbitrary_ranges_round_trip(ids, block_ids, plane_bits, data):
    reader = PlaneReader(
        write_token_stream(ids, PlaneLayout(block_ids, plane_bits, 32 // plane_bits))
    )
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert reader.read(start, stop - start).tolist() == ids[start:stop]
    assert len(reader.index) == -(-len(ids) // block_ids)


def test_corruption_is_detected_and_isolated_to_its_chunk():
    stream = write_token_stream(list(range(1_000, 1_200)), PlaneLayout(100, 8, 2))
    # Deliberately corrupt one byte of the first chunk, then truncate the file.
    stream.getbuffer()[20] ^= 1
    assert PlaneReader(stream).read(100, 2).tolist() == [1_100, 1_101]
    with pytest.raises(OSError, match="chunk 0"):
        PlaneReader(stream).read(0, 1)
    with pytest.raises(OSError, match="not a complete file"):
        PlaneReader(io.BytesIO(stream.getvalue()[:-1]))


def test_sample_is_stored_in_doc_id_order(
    spark, sample, sample_documents, whole_text_ids, tmp_path
):
    rows = sorted(sample_documents, key=lambda row: row["doc_id"])
    token_arrays = [
        np.array([*whole_text_ids(WORD_BPE_FILE, row["text"]), 2], TOKEN_ID_DTYPE)
        for row in rows
    ]
    offsets = list(accumulate(map(len, token_arrays), initial=0))
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, offsets, token_arrays)
    ]
    assert_rows(stored_tokens(spark, sample, str(tmp_path)), expected)
    shards = sorted((tmp_path / "tokens/shards").iterdir())
    readers = [PlaneReader(io.BytesIO(shard.read_bytes())) for shard in shards]
    assert np.array_equal(
        np.concatenate([reader.read(0, reader.count) for reader in readers]),
        np.concatenate(token_arrays),
    )
    assert sum(shard.stat().st_size for shard in shards) < 1.8 * offsets[-1]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, whole_text_ids, settings, tmp_path, plane_bits
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_documents()
    output_dir = str(tmp_path / "a folder")
    encoding = load_encoding(
        spark, vocabulary_path(WORD_BPE_FILE), end_id=70_000, by_word=plane_bits == 8
    )
    write_token_files(
        to_dataframe(spark, rows, clashing=True),
        encoding,
        output_dir,
        block_ids=1_000,
        plane_bits=plane_bits,
    )
    actual = sorted(
        records(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    assert_rows(
        [
            (row["doc_id"], np.frombuffer(row["ids"], TOKEN_ID_DTYPE).tolist())
            for row in actual
        ],
        [
            (row["doc_id"], [*whole_text_ids(WORD_BPE_FILE, row["text"]), 70_000])
            for row in rows
        ],
    )
    assert [row["doc_id"] for row in actual] == [
        -3,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        7,
        10,
        11,
        2**62,
        None,
        None,
    ]
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual), initial=0)
    )[:-1]
    assert_rows(
        read_token_files(spark, output_dir, spark.range(4, 6).toDF("doc_id")),
        actual[4:6],
    )


def test_empty_input_writes_readable_output(spark, tmp_path):
    write_token_files(
        to_dataframe(spark, []),
        load_encoding(spark, vocabulary_path(WORD_BPE_FILE), 2),
        str(tmp_path / "none"),
    )
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
