"""Queries that run each operator on a full table with production settings and reduce it to verifiable digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.llm import byte_bpe
from sitecat.llm.documents import text_or_empty, split_words
from sitecat.llm.host_lists import ALLOW, BLOCK, Rule
from sitecat.llm.jaccard_join import cluster_by_jaccard
from sitecat.llm.lexical_search import search
from sitecat.llm.packing import pack_documents
from sitecat.llm.quality import evaluate_quality
from sitecat.llm.simhash import cluster_near_duplicates
from sitecat.llm.source_divergence import audit_sources
from sitecat.llm.substring_dedup import remove_repeated_passages
from sitecat.llm.suffix_dedup import remove_repeated_bytes
from sitecat.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from sitecat.llm.token_files import read_token_files, write_token_files
from sitecat.llm.tokenizing import Encoding, load_encoding, vocabulary_path
from sitecat.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from sitecat.llm.url_reputation import filter_urls, extract_path
from sitecat.sources.storage import resolve_output_folder
from sitecat.sources.tables import InputSource, read_optional, read_table

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def repeated_passages(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count each document's words in 50-word passages seen in earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data, DOCUMENTS))
    return deduplicated.withColumn(
        "kept", split_words(text_or_empty("kept_text"))
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus to ``tokens`` as plane-compressed token ids, then read it back and summarize each document."""
    encoding = load_encoding(
        spark, vocabulary_path("word_bpe_49k.json", tokenizers), end_id=2, by_word=True
    )
    folder = f"{resolve_output_folder(spark, output)}/tokens"
    write_token_files(read_table(spark, data, DOCUMENTS), encoding, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to how often its host has served bad documents.

    The trailing number in a page's path is its document id. A document is bad if labelled toxic or low quality.
    """
    pages = read_table(spark, data, PAGES).select("page_id", "url")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = (
        read_optional(spark, data, LABELS)
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("is_bad"))
    )
    doc_id = F.regexp_extract(
        extract_path(F.col("url")), r"/([0-9]+)(/|\.html)?\z", 1
    ).try_cast("bigint")
    outcomes = skew_safe_join(
        pages.select("url", doc_id.alias("doc_id")), labels, "doc_id", "inner"
    )
    return filter_urls(pages, outcomes, URL_RULES).drop("url")


def byte_pair_round_trip(
    spark: SparkSession, data: InputSource, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, returning digests of the token ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(vocabulary_path("byte_bpe_50k.tiktoken", tokenizers))
    ids = F.col("ids")
    serialized_ids = byte_bpe.decode_tokens(
        ids, [rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)]
    )
    return byte_bpe.encode_documents(read_table(spark, data, DOCUMENTS), ranks).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data, DOCUMENTS)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_removed",
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data, DOCUMENTS))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = evaluate_quality(read_table(spark, data, DOCUMENTS))
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out for evaluation."""
    scored = score_toxicity(
        read_table(spark, data, DOCUMENTS), toxicity_model(spark, data)
    )
    score = F.col("toxicity")
    predicted = (score >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score"), predicted
    )


def packed_sequences(
    spark: SparkSession, data: InputSource, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each piece's placement and token checksum."""
    pieces = pack_documents(
        read_table(spark, data, DOCUMENTS), load_packing_encoding(spark, tokenizers)
    )
    return with_checksums(pieces).drop("ids")


def benchmark_matches(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item, to detect possible benchmark contamination."""
    return search(
        read_table(spark, data, DOCUMENTS), read_table(spark, data, BENCHMARK), top=20
    )


def overlapping_documents(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each document's four-word shingle count and the smallest id in its cluster at 85% Jaccard similarity."""
    return cluster_by_jaccard(
        read_table(spark, data, DOCUMENTS), shingle_words=4, min_percent=85
    )


def source_divergences(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return, per language, each source's term divergence from every other source and its 10 most distinctive terms."""
    return audit_sources(
        read_table(spark, data, DOCUMENTS), min_documents=10, top_terms=10
    )


def toxicity_model(spark: SparkSession, data: InputSource) -> ToxicityModel:
    """Train the toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    return train_toxicity(
        read_table(spark, data, DOCUMENTS),
        read_table(spark, data, LABELS).filter(~_is_held_out()),
    )


def load_packing_encoding(
    spark: SparkSession, tokenizers: str | None = None
) -> Encoding:
    """Load the vocabulary and end token id used for the training sequences."""
    return load_encoding(
        spark, vocabulary_path("byte_bpe_50k.json", tokenizers), end_id=1, by_word=True
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` column to packed pieces so that a data loader can verify their token ids."""
    leading_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    other_columns = [name for name in pieces.columns if name not in leading_columns]
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *leading_columns, *other_columns
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
