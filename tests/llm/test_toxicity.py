import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from sitecat.llm import queries
from sitecat.llm.deobfuscation import (
    TextDeobfuscator,
    count_character_ngrams,
    train_character_model,
    with_deobfuscated_text,
)
from sitecat.llm.disguise_signs import ObfuscationDetector
from sitecat.llm.noisy_channel import (
    BOUNDARY,
    Arc,
    Decoder,
    build_lattice,
    required_ngrams,
)
from sitecat.llm.tables import DOCUMENTS, LABELS
from sitecat.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    to_dataframe,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, make_dataframe, load, records

# The insults, sentences and obfuscated variants are synthetic test data.
INSULTS = ("idiot", "stupid", "loser", "fool")
BENIGN_TEXT = "I saw a good film and a small tree, as I said."
OBFUSCATION_CASES = {
    "you 1d10t!": "you idiot!",
    "so $tup!d, a l0s3r": "so stupid, a loser",
    "1oser and idio7": "loser and idiot",
    "stuuuuupid foooool": "stupid fool",
    "what a s t u p i d film": "what a stupid film",
    "an i.d.i.o.t. said": "an idiot. said",
    "L-O-S-E-R": "loser",
    "s 7 u p 1 d": "stupid",
    "st*pid f00000l": "stupid fool",
    "an idi-ot": "an idiot",
    "stu.pid": "stupid",
    "lo_ser": "loser",
    "st.up.id": "stupid",
    "idi--ot": "idiot",
    "stuupid": "stupid",
    "stuUpid": "stupid",
    "iiddiioott": "idiot",
    "Good ffool": "Good fool",
    "an idi ot said": "an idiot said",
    "id io t": "idiot",
    "i. d. i. o. t": "idiot",
    "l/o/s/e/r": "loser",
    "f  o  o  l": "fool",
    "s\u200bt\u200bu\u200bp\u200bi\u200bd": "stupid",
    "5tu\np1d": "stupid",
}
WORD_SPLITTERS = {
    "halves": lambda word: f"{word[: len(word) // 2]} {word[len(word) // 2 :]}",
    "after three": lambda word: f"{word[:3]} {word[3:]}",
    "pairs": lambda word: " ".join(
        word[start : start + 2] for start in range(0, len(word), 2)
    ),
    **{
        repr(separator): separator.join
        for separator in (" ", "  ", ". ", "/", "\u200b")
    },
}


@pytest.fixture(scope="module")
def labelled(spark):
    def make_text(doc_id: int) -> str:
        return f"{generate_text(doc_id, 40)} {INSULTS[doc_id // 5 % 4] if doc_id % 5 == 0 else ''} {BENIGN_TEXT}"

    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(400)
    ]
    labels += [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 1, "toxic": None},
        {"doc_id": 5, "toxic": 0},
    ]
    return to_dataframe(
        spark, make_documents(map(make_text, range(400))), clashing=True
    ), make_dataframe(spark, LABELS, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


@pytest.fixture(scope="module")
def restorer(model):
    return TextDeobfuscator(model.grams.cache, model.grams.sought)


@pytest.fixture(scope="module")
def sample_model(spark, data_root):
    return queries.toxicity_model(spark, str(data_root / "sf0.1"))


@pytest.mark.parametrize(("disguised", "plain"), OBFUSCATION_CASES.items())
def test_restores_obfuscated_text(restorer, disguised, plain):
    assert restorer.restore([disguised]) == [plain]


@pytest.mark.parametrize("is_trained", [True, False], ids=["trained", "all_ties"])
def test_viterbi_returns_first_maximum_likelihood_path(model, is_trained):
    decoder = Decoder(model.grams.cache if is_trained else Counter())
    rng = random.Random(0)

    def log_likelihood(path: tuple[tuple[int, Arc], ...]) -> float:
        total, context, is_obfuscated = 0, BOUNDARY, False
        for arc_index, arc in (*path, (0, Arc(BOUNDARY))):
            if not arc.meant and context == BOUNDARY:
                return float("-inf")
            context, lm_score = (
                decoder.step(context, arc.meant) if arc.meant else (context, 0)
            )
            total += lm_score + (arc.again if is_obfuscated else arc.first)
            is_obfuscated = context != BOUNDARY and (is_obfuscated or arc_index > 0)
        return total

    segments = [
        "".join(rng.choices("idotfl1107!*. -", k=rng.randint(1, 7))) for _ in range(400)
    ]
    for segment in [*segments, "1d10t", "f00o l", "i.d.1.o.7"]:
        best_path = max(
            product(*map(enumerate, build_lattice(segment))), key=log_likelihood
        )
        assert decoder.decode(segment) == "".join(arc.meant for _, arc in best_path)
        accessed_ngrams = defaultdict(float)
        Decoder(accessed_ngrams).decode(segment)
        assert accessed_ngrams.keys() <= required_ngrams(segment)


def test_detects_obfuscated_target_words_regardless_of_adjacent_texts(model):
    detector = ObfuscationDetector(model.grams.sought)
    rng = random.Random(1)
    leet_table = str.maketrans("iotsel", "107$31")

    def obfuscate(word: str) -> str:
        letters = [
            rng.choice([char, char, char.upper(), char * 2, char.translate(leet_table)])
            for char in word
        ]
        return letters[0] + "".join(
            rng.choice(["", "", "", " ", " - ", "\n\n", "🩺"]) + char
            for char in letters[1:]
        )

    obfuscated_words = [obfuscate(rng.choice(INSULTS)) for _ in range(500)]
    texts = [f"so {word}, then" for word in obfuscated_words]
    for word, spans in zip(obfuscated_words, detector.stretches(texts), strict=True):
        assert any(start <= 3 and 3 + len(word) <= stop for start, stop in spans)
    assert detector.stretches(["idi", "ot", "", "a b", "c"]) == [[]] * 5


@pytest.mark.parametrize(
    "text",
    ["", BENIGN_TEXT, "Good!! It was $15 in 2024, or 3 + 4 *** ok", "small***  tree\n"],
)
def test_plain_text_is_unchanged(restorer, text):
    assert restorer.restore([text]) == [text]


def test_preserves_legitimate_double_letters_and_separators(restorer):
    text = "A Good-film, a small_tree and a tree.I saw 3.14 on 2024-01-05"
    assert restorer.restore([text]) == [text]


def test_flags_obfuscated_insults_at_end_of_long_text(spark, model):
    docs = to_dataframe(
        spark,
        make_documents(
            [
                BENIGN_TEXT,
                *(
                    f"{generate_text(1, 20_000)} {obfuscated}"
                    for obfuscated in OBFUSCATION_CASES
                ),
            ]
        ),
    )
    assert [row["doc_id"] for row in records(drop_toxic(docs, model))] == [0]
    restored_df = with_deobfuscated_text(
        to_dataframe(spark, make_documents([None, "an 1d10t"])), model.grams
    )
    assert_rows(restored_df.select("restored_text"), [("",), ("an idiot",)])


def test_character_ngram_counts_are_independent_of_partitioning(spark):
    docs = to_dataframe(spark, make_documents(["A bc, Def", None, "def"]))
    expected = {" a ": 1, " bc ": 1, "bc ": 1, " def": 2, "def ": 2, "ef ": 2}
    assert_rows(count_character_ngrams(docs), expected.items())
    assert_rows(count_character_ngrams(docs.coalesce(1)), expected.items())


def test_restores_rare_word_when_ngrams_exceed_cache_size(spark):
    # Random CJK ideographs simulate a language that dominates the corpus.
    dominant_text = "".join(
        map(chr, random.Random(0).choices(range(0x4E00, 0x4E80), k=210_000))
    )
    char_model = train_character_model(
        to_dataframe(spark, make_documents([dominant_text] * 4 + ["lilt lilt lilt"]))
    )
    assert not char_model.is_all_cached and "lilt" not in char_model.cache
    restored_df = with_deobfuscated_text(
        to_dataframe(spark, make_documents(["a l11t"])), char_model
    )
    assert_rows(restored_df.select("restored_text"), [("a lilt",)])


def test_scores_are_independent_of_cache_size(spark, labelled, model):
    small_cache_model = train_toxicity(
        *labelled, max_cached_grams=5, max_cached_term_bytes=5
    )
    assert (
        model.grams.is_all_cached
        and len(small_cache_model.grams.cache) == 5
        and small_cache_model.cached_terms is None
    )
    assert (
        dict(small_cache_model.terms.collect()),
        small_cache_model.coefficients,
    ) == (model.cached_terms, model.coefficients)
    docs = to_dataframe(
        spark,
        make_edge_case_documents() + make_documents([BENIGN_TEXT, *OBFUSCATION_CASES]),
        clashing=True,
    )
    assert_rows(score_toxicity(docs, small_cache_model), score_toxicity(docs, model))
    assert_rows(drop_toxic(docs, small_cache_model), drop_toxic(docs, model))
    assert score_toxicity(to_dataframe(spark, []), small_cache_model).isEmpty()


def test_large_toxic_vocabulary_is_not_truncated(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.sample("cghjkqwxyñç", 9)) for _ in range(6_000)})
    shuffled_words = [word for _ in range(4) for word in rng.sample(words, len(words))]
    texts = [
        " ".join(shuffled_words[start : start + 500])
        for start in range(0, len(shuffled_words), 500)
    ]
    labels = make_dataframe(
        spark,
        LABELS,
        [
            {"doc_id": doc_id, "toxic": int(doc_id < len(texts))}
            for doc_id in range(900)
        ],
    )
    trained_model = train_toxicity(
        to_dataframe(
            spark,
            make_documents([*texts, *(generate_text(seed, 9) for seed in range(850))]),
        ),
        labels,
    )
    assert trained_model.cached_terms.keys() >= set(words)


def test_detects_split_insults_and_preserves_plain_words(
    spark, data_root, sample_model
):
    term_weights = sample_model.cached_terms
    insults = sorted(filter(str.isalpha, term_weights), key=term_weights.get)[-20:]
    texts = [
        f"they wrote {splitter(word)} there"
        for splitter in WORD_SPLITTERS.values()
        for word in insults
    ]
    misses_by_splitter = Counter(
        row["doc_id"] // 20
        for row in records(
            drop_toxic(to_dataframe(spark, make_documents(texts)), sample_model)
        )
    )
    assert max(misses_by_splitter.values(), default=0) <= 2
    plain_texts = [
        row["text"] or "" for row in load(str(data_root / "sf0.1"), DOCUMENTS)
    ]
    restored_texts = TextDeobfuscator(
        sample_model.grams.cache, sample_model.grams.sought
    ).restore([*plain_texts, " ".join(insults)])
    assert restored_texts.pop() == " ".join(insults) and "worthless" in insults
    lost_word_count = sum(
        len(set(filter(str.isalpha, original.split())) - set(restored.split()))
        for original, restored in zip(plain_texts, restored_texts)
    )
    assert lost_word_count < 1e-3 * sum(len(text.split()) for text in plain_texts)


def test_precision_and_recall_on_held_out_labels(
    spark, data_root, sample_model, monkeypatch
):
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: sample_model)
    input_dir = str(data_root / "sf0.1")
    scores = records(queries.toxicity_scores(spark, input_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scores
    )
    labels_by_id = {row["doc_id"]: row["toxic"] for row in load(input_dir, LABELS)}
    pairs = [
        (row["predicted"], labels_by_id[row["doc_id"]])
        for row in scores
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.9 * (
        true_positives + pairs.count((0, 1))
    ) and true_positives > 0.9 * (true_positives + pairs.count((1, 0)))


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark, model):
    docs = to_dataframe(spark, make_edge_case_documents(), clashing=True)
    scored_rows = records(score_toxicity(docs, model))
    assert len(scored_rows) == len(make_edge_case_documents())
    (baseline_score,) = {
        row["toxicity"] for row in scored_rows if row["text"] in (None, "", "one")
    }
    assert 0 < baseline_score < THRESHOLD
    assert_rows(drop_toxic(docs, model), docs)
    assert score_toxicity(to_dataframe(spark, []), model).isEmpty()


@pytest.mark.parametrize("toxic", [[], [0, 0], [1, 1], [1, 0]])
def test_uninformative_labels_flag_no_documents(spark, toxic):
    docs = to_dataframe(spark, make_documents(["one text", "another"][: len(toxic)]))
    labels = make_dataframe(
        spark,
        LABELS,
        [{"doc_id": doc_id, "toxic": label} for doc_id, label in enumerate(toxic)],
    )
    trained_model = train_toxicity(docs, labels)
    assert trained_model.terms.isEmpty() and drop_toxic(
        docs, trained_model
    ).count() == len(toxic)
