"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitecat.llm.tables import DOCUMENTS
from tests.support import make_arrow_table

# Names that the operators use for their intermediate or output columns.
COLLIDING_COLUMNS = (
    "row_id",
    "row_hash",
    "finding",
    "copy",
    "start",
    "seed",
    "words",
    "ids",
    "group",
    "x",
    "n_words",
    "kept",
    "repeats",
    "fingerprint",
    "toxicity",
    "_left_row_id",
    "dotted.name",
)
_SYLLABLES = "ba de fi go lu ma ne or pi ra se tu vé zo an ent".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    separators = [" "] * 30 + [", ", ". ", ". ", ".\n"]
    parts = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ]
    return "".join(parts).rstrip()


def make_document(doc_id: int | None, text: str | None, **overrides: object) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": len(text or ""),
        **overrides,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, empty and long texts, and duplicate IDs, rows and text."""
    shared_text = generate_text("shared", 120)
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\x0b\x0c\r"),
        make_document(4, "one"),
        make_document(
            5, f"\n {generate_text(5, 80)} {shared_text}\t\t{generate_text(55, 70)} "
        ),
        make_document(6, shared_text, lang=None, source=None, n_chars=None),
        make_document(7, generate_text(7, 90)),
        make_document(7, generate_text(7, 90)),
        make_document(7, generate_text(77, 90)),
        make_document(None, f"{shared_text} {generate_text(8, 60)}"),
        make_document(None, None, lang=None, source=None, n_chars=None),
        make_document(-3, generate_text(9, 90_000)),
        make_document(
            2**62,
            "İSTANBUL ΣΊΣΥΦΟΣ naïve\u00a0café 日本語\u3000😀 e\u0301 \x00 \x1c \x85 it's <|endoftext|> 12 ,.  ",
        ),
        make_document(10, "x" * 70_000),
        make_document(11, "la " * 3_000),
    ]


def to_dataframe(
    spark: SparkSession, rows: Iterable[dict], clashing: bool = False
) -> DataFrame:
    table = make_arrow_table(DOCUMENTS, rows)
    for name in COLLIDING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)
