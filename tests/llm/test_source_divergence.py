import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sitecat.llm import iceberg_terms, source_divergence
from sitecat.llm.execution import BATCH_BYTES_CONF, map_batches
from sitecat.llm.iceberg_terms import (
    count_prefixes,
    build_inverted_index,
    build_membership_filter,
)
from sitecat.llm.queries import source_divergences
from sitecat.llm.queries_sql import SOURCE_DIVERGENCES_SQL
from sitecat.llm.source_divergence import audit_sources
from tests.llm.corpus import (
    to_dataframe,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, run_sql


def smoothed_term_frequencies(
    counts: Counter, vocabulary: list[bytes]
) -> dict[bytes, int]:
    total = sum(counts[term] + 2 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def brute_force_divergence(
    docs: list[dict], min_documents: int, top_k: int = 10
) -> list[tuple]:
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    rows = []
    for row in docs:
        terms = re.findall(rb"[a-z\x80-\xff]+", (row["text"] or "").encode().lower())
        doc_freqs[row["lang"] or ""].update(set(terms))
        counts[row["lang"] or ""][row["source"] or ""].update(terms)
    for lang, sources in counts.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        lang_freqs = smoothed_term_frequencies(
            sum(sources.values(), Counter()), vocabulary
        )
        source_freqs = {
            source: smoothed_term_frequencies(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_freqs.items():
            divergences = {
                name: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in vocabulary)
                for name, q in source_freqs.items()
            }
            del divergences[source]
            overrepresented = {
                t: q for t, q in lang_freqs.items() if sources[source][t] and p[t] > q
            }
            term_scores = {
                t.decode(): (p[t] - q) ** 2 // (p[t] + q)
                for t, q in overrepresented.items()
            }
            for part, scores, limit in (
                ("pair", divergences, None),
                ("term", term_scores, top_k),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                rows += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return rows


def test_sample_audit_matches_reference_sql(spark, sample):
    assert_rows(
        source_divergences(spark, sample), run_sql(sample, SOURCE_DIVERGENCES_SQL)
    )


def test_handles_edge_cases_ties_and_terms_at_prefix_length_boundaries(spark):
    boundary_terms = " ".join(
        "y" * (length + delta)
        for length in (4, 8, 16, 64, 1024)
        for delta in (-1, 0, 1)
    )
    docs = make_edge_case_documents() + [
        make_document(20, f"{boundary_terms} {'x' * 70_000} aaaé ～ 😀", source=name)
        for name in "ab"
    ]
    docs += [
        make_document(21, None, source="silent"),
        make_document(22, "rare", lang="xx"),
    ]
    docs += [make_document(23, "", lang="xx", source="")]
    assert_rows(
        audit_sources(to_dataframe(spark, docs, clashing=True), 2, 30),
        brute_force_divergence(docs, 2, 30),
    )


def test_matches_brute_force_with_small_tiles_and_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", 3)
    monkeypatch.setattr(source_divergence, "CELL_TERMS", 20)
    monkeypatch.setattr(iceberg_terms, "MAX_FILTER_BITS", 64)
    docs = [
        make_document(
            n, generate_text(n, 5 + n % 11 * 9), lang="ab"[n % 2], source=f"s{n % 11}"
        )
        for n in range(150)
    ]
    assert_rows(
        audit_sources(to_dataframe(spark, docs), 3), brute_force_divergence(docs, 3)
    )


def test_matches_brute_force_with_small_blocks_and_many_buckets(
    spark, monkeypatch, settings
):
    settings({BATCH_BYTES_CONF: "1000"})
    monkeypatch.setattr(iceberg_terms, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(iceberg_terms, "BUCKET_COUNTS", 200)
    docs = [
        make_document(
            n, generate_text(n, n % 11 * 9), lang="aab"[n % 3], source=f"s{n % 7}"
        )
        for n in range(150)
    ]
    assert_rows(
        audit_sources(to_dataframe(spark, docs), 3), brute_force_divergence(docs, 3)
    )


def test_counts_are_batched_before_shuffle(spark, monkeypatch):
    outputs = []

    def map_batches_spy(*args):
        outputs.append(map_batches(*args))
        return outputs[-1]

    docs = [
        make_document(n, generate_text(n, 300), source=f"s{n % 20}") for n in range(60)
    ]
    index = build_inverted_index(to_dataframe(spark, docs))
    monkeypatch.setattr(iceberg_terms, "map_batches", map_batches_spy)
    prefix_counts = count_prefixes(index, 64).drop("documents")
    assert prefix_counts.count() > 5_000 and outputs[-1].count() <= 3
    iceberg_terms.count_terms_by_source(index, prefix_counts)
    assert outputs[-1].count() <= 3


def test_index_row_groups_hold_a_bounded_number_of_blocks(spark):
    index = build_inverted_index(
        to_dataframe(
            spark, [make_document(n, "word", lang=f"l{n}") for n in range(300)]
        )
    )
    footers = [pq.read_metadata(path) for path in index.inputFiles()]
    row_group_sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == 300 and max(row_group_sizes) <= 32


def test_handles_block_whose_combined_term_and_document_ids_exceed_32_bits(spark):
    unique_suffix = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    docs = spark.range(70_000, numPartitions=1).select(
        F.concat(F.lit("walks walk"), unique_suffix).alias("text")
    )
    assert_rows(
        count_prefixes(build_inverted_index(docs), 4), [(b"", b"walk", 70_000, 140_000)]
    )


def test_count_prefixes_counts_distinct_documents_and_skips_pruned_prefixes(spark):
    index = build_inverted_index(
        to_dataframe(
            spark,
            make_documents(["walked walking walks", "walker rare", "rarely rarest"]),
        )
    )
    first_level = count_prefixes(index, 4)
    assert_rows(first_level, [(b"en", b"walk", 2, 4), (b"en", b"rare", 2, 3)])
    second_level = count_prefixes(
        index, 5, 4, build_membership_filter(first_level.filter("occurrences = 4"))
    )
    assert_rows(
        second_level,
        [(b"en", b"walke", 2, 2), (b"en", b"walki", 1, 1), (b"en", b"walks", 1, 1)],
    )


def test_smoothed_share_is_exact_when_product_exceeds_64_bits(spark):
    count = 3 * 10**13 + 1
    total = 10**14 + 7
    terms = 10**8
    df = spark.createDataFrame(
        [(count, total, terms)], "count long, total long, terms long"
    )
    share = df.select(
        source_divergence._smoothed_share(F.col("count"), "total")
    ).first()[0]
    assert share == 1 + 10**9 * (count + 2) // (total + 2 * terms)


def test_handles_empty_input_and_missing_group_columns(spark):
    assert audit_sources(to_dataframe(spark, [])).isEmpty()
    assert audit_sources(
        to_dataframe(spark, make_documents(["a b", "a"])).select("doc_id", "text"), 1
    ).isEmpty()
