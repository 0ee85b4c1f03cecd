"""Turn raw documents into packed training sequences: filter, deduplicate, pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns, regardless of
their names. Every stage treats null text as empty, never truncates long text, and returns no rows for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitecat.llm.execution import materialize_result
from sitecat.llm.packing import pack_documents
from sitecat.llm.quality import drop_low_quality
from sitecat.llm.queries import load_packing_encoding, toxicity_model, with_checksums
from sitecat.llm.simhash import drop_near_duplicates
from sitecat.llm.substring_dedup import drop_repeated_passages
from sitecat.llm.tables import DOCUMENTS
from sitecat.llm.toxicity import drop_toxic
from sitecat.sources.tables import read_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Only the text is scored, so duplicate rows get the same result and nulls in other columns have no effect.
    Empty texts are kept, and a score exactly at the threshold is dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and outliers within each language and source group.

    Empty texts are dropped. A null language or source forms its own group. Duplicate rows each count in the fit
    and get the same result regardless of their ids. A distance exactly at the threshold is kept.
    """
    return drop_low_quality(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the smallest id in each group.

    Empty texts form one group. A row with a null id is kept only if all ids in its group are null. Ties between
    duplicate rows or rows that share an id are broken by a row hash.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and update ``n_chars``.

    A document with all its words removed is dropped, while an already empty one is kept. Rows that share an id
    are not deduplicated against each other, and null ids sort last.
    """
    return drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its ids and its sequence and step position.

    An empty text yields only the end-of-text token. Duplicate rows and rows with null ids are packed once per
    occurrence. Other input columns are dropped.
    """
    return with_checksums(pack_documents(docs, load_packing_encoding(spark)))


STAGES = [
    ("toxicity", filter_toxic),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the checkpoint directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
