import pickle

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sitecat.llm import word_table
from sitecat.llm.word_table import MAX_WORD_BYTES, WordTable


def make_word_table(entries: dict[bytes, list[int]]) -> WordTable:
    return WordTable(
        pa.array(list(entries), pa.binary()),
        pa.array(entries.values(), pa.list_(pa.int32())),
    )


def look_up_words(table: WordTable, words: list[bytes]) -> list[list[int] | None]:
    return table.look_up(pa.array(words, pa.binary())).to_pylist()


@settings(deadline=None)
@given(
    st.sets(st.binary(max_size=MAX_WORD_BYTES)),
    st.lists(st.binary(max_size=2 * MAX_WORD_BYTES)),
)
def test_lookup_matches_dict(known_words, other_words):
    entries = {word: [index, *word] for index, word in enumerate(known_words)}
    words = [
        *other_words,
        *known_words,
        *(word + b"\0" for word in known_words),
        *(word[:-1] for word in known_words),
    ]
    assert look_up_words(make_word_table(entries), words) == list(
        map(entries.get, words)
    )


def test_hash_collisions_never_return_wrong_ids(monkeypatch):
    monkeypatch.setattr(
        word_table, "_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    assert look_up_words(
        make_word_table({b"a": [1], b"b": [2]}), [b"b", b"c", b"a"]
    ) == [None, None, [1]]


def test_large_table_is_hashed_lazily_and_only_once(monkeypatch):
    hashed_batch_sizes = []
    original_hashes = word_table._hashes
    monkeypatch.setattr(
        word_table,
        "_hashes",
        lambda words: hashed_batch_sizes.append(len(words)) or original_hashes(words),
    )
    entries = {b"word%d" % index: [index] for index in range(50_000)}
    table = pickle.loads(pickle.dumps(make_word_table(entries)))
    assert not hashed_batch_sizes
    assert look_up_words(table, list(entries)) == list(entries.values())
    hashed_batch_sizes.clear()
    assert look_up_words(table, [b"word7", b"other"]) == [[7], None]
    assert hashed_batch_sizes == [2]
