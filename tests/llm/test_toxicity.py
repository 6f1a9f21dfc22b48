"""Tests for the label model and toxicity classifier. All texts, insults included, are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    documents,
    store,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, collect_sorted_rows, sample_data_dir
from tillbook.llm.label_model import LabelModel
from tillbook.llm.queries import toxicity_scores
from tillbook.llm.term_classifier import TermClassifier, TrainingConfig
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model
from tillbook.llm.toxicity_voters import ENGLISH_LABELING_FUNCTIONS, LabelingFunctions

KNOWN_TOXIC_WORDS = ["idiot", "scum", "pathetic", "loser"]
UNKNOWN_TOXIC_WORDS = ["grawlix", "snollygoster", "fopdoodle"]


def generate_corpus(num_docs: int, toxic_words: list[str]) -> list[tuple]:
    """Generate synthetic documents, appending three toxic words to every fifth one."""
    rng = random.Random(3)
    insults_per_doc = (
        rng.sample(toxic_words, 3) if n % 5 == 0 else [] for n in range(num_docs)
    )
    return [
        (n, " ".join(words(n, 40) + insults))
        for n, insults in enumerate(insults_per_doc)
    ]


def predict_labels(spark, model, *texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model.classifier)
    return [
        predicted
        for _, predicted in collect_sorted_rows(scored_df.select("doc_id", "predicted"))
    ]


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng, size = np.random.default_rng(0), 50_000
    y_true = rng.random(size) < 0.2
    tpr_fpr_pairs = [(0.8, 0.05), (0.6, 0.02), (0.5, 0.1), (0.7, 0.01), (0.3, 0.3)]
    votes = [rng.random(size) < np.where(y_true, *rates) for rates in tpr_fpr_pairs]
    # Two noisy copies of the uninformative last function would dominate if assumed independent.
    votes += [votes[-1] ^ (rng.random(size) < 0.02) for _ in range(2)]
    votes = np.array(votes, np.int64).T
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        patterns, counts, patterns.mean(axis=1), np.full(len(counts), np.nan)
    )

    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.recalls == pytest.approx(votes[y_true].mean(axis=0), abs=0.02)
    assert model.precisions == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.02
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4, 4]
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.96


@pytest.mark.parametrize("size", [1500, 30_000])
def test_high_precision_labeling_functions_do_not_cancel_out(size):
    # Every fifth text contains three of six insults, four of which have a labeling function.
    votes = np.zeros((size, 4), np.int64)
    votes[::5] = (
        np.random.default_rng(0).random((size // 5, 6)).argsort(axis=1)[:, :4] < 3
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        patterns, counts, patterns.any(axis=1), np.full(len(counts), np.nan)
    )

    assert np.flatnonzero(model.posterior(votes) > 0.5).tolist() == list(
        range(0, size, 5)
    )
    assert model.precisions == pytest.approx(1, abs=0.02)


@pytest.mark.parametrize(
    ("text", "voters"),
    [
        ("You're such an IDIOT!", {"stupidity", "direct_attack"}),
        (
            "Shut up, or I'll hurt you, sh*thead",
            {"dismissal", "threat", "masked_swearing"},
        ),
        ("Thank you for the classic scrapbook.", {"courtesy"}),
        ("", set()),
    ],
)
def test_labeling_functions_match_whole_words_and_patterns(text, voters):
    votes = ENGLISH_LABELING_FUNCTIONS.vote(pa.array([text]))[0]
    assert {
        name for name, vote in zip(ENGLISH_LABELING_FUNCTIONS.names, votes) if vote
    } == voters


def test_classifier_learns_out_of_lexicon_words_without_labels(spark, tmp_path):
    docs_df = documents(
        spark, generate_corpus(1500, KNOWN_TOXIC_WORDS + UNKNOWN_TOXIC_WORDS[:2])
    )
    model = train_toxicity_model(docs_df, limits=TrainingConfig(max_rows=1000))
    benign_text = " ".join(words("harmless", 300))
    assert predict_labels(
        spark, model, f"{benign_text} Grawlix, snollygoster!", benign_text
    ) == [1, 0]
    assert (
        model.voter_report(spark).filter("voter = 'stupidity'").first().precision > 0.9
    )

    model.classifier.save(spark, str(tmp_path))
    assert TermClassifier.load(spark, str(tmp_path)) == model.classifier


def test_classifier_flags_single_lexicon_word_without_labels(spark):
    model = train_toxicity_model(
        documents(
            spark, generate_corpus(1500, KNOWN_TOXIC_WORDS + UNKNOWN_TOXIC_WORDS[:2])
        )
    )
    assert predict_labels(spark, model, *KNOWN_TOXIC_WORDS) == [1, 1, 1, 1]


def test_model_adapts_to_another_language_with_few_labels(spark_as_if_large):
    rows = generate_corpus(1500, UNKNOWN_TOXIC_WORDS)
    labels = [(n, int(n % 5 == 0)) for n in range(60)]
    labels += [(1, 0), (2, 1), (70, None), (None, 1), (9999, 1)]
    labels_df = create_df(spark_as_if_large, "doc_id int, toxic int", labels)
    model = train_toxicity_model(
        documents(spark_as_if_large, rows + EDGE_CASE_ROWS), labels_df
    )
    scored_df = score_toxicity(documents(spark_as_if_large, rows), model.classifier)
    flagged_ids = collect_sorted_rows(
        scored_df.filter("predicted = 1").select("doc_id")
    )
    assert flagged_ids == [(n,) for n in range(0, 1500, 5)]
    assert predict_labels(
        spark_as_if_large, model, "ba " * 500_000 + " ".join(UNKNOWN_TOXIC_WORDS)
    ) == [1]


def test_duplicates_of_long_toxic_text_do_not_displace_other_toxic_terms(spark):
    # 150 exact and 100 near duplicates of a synthetic toxic text with over 10,000 distinct words.
    long_text = " ".join([*KNOWN_TOXIC_WORDS, *(f"filler{n}" for n in range(10_500))])
    duplicates = list(
        enumerate(
            [long_text] * 150 + [f"{long_text} edit{n}" for n in range(100)], 1000
        )
    )
    rows = generate_corpus(1000, UNKNOWN_TOXIC_WORDS)
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (n, 1) for n, _ in duplicates
    ]
    labels_df = create_df(spark, "doc_id long, toxic int", labels)
    model = train_toxicity_model(documents(spark, rows + duplicates), labels_df)
    scored_df = score_toxicity(
        documents(spark, rows + duplicates[:1]), model.classifier
    )
    flagged_ids = collect_sorted_rows(
        scored_df.filter("predicted = 1").select("doc_id")
    )
    assert flagged_ids == [(n,) for n in range(0, 1001, 5)]


def test_exact_duplicates_do_not_change_classifier(spark_as_if_large):
    def fit(rows: list[tuple]) -> TermClassifier:
        train_df = create_df(spark_as_if_large, "text string, target double", rows)
        return TermClassifier.fit(train_df, TrainingConfig(), {})

    rows = [
        (text, float(n % 5 == 0))
        for n, text in generate_corpus(100, UNKNOWN_TOXIC_WORDS)
    ]
    quotation = (" ".join(["quoted", *UNKNOWN_TOXIC_WORDS]), 0.0)
    baseline = fit([*rows, quotation])
    assert baseline.weights.keys() >= set(UNKNOWN_TOXIC_WORDS)
    assert fit(rows + [quotation, rows[0]] * 200) == baseline


@pytest.mark.parametrize("counted_terms", [50, 3000])
def test_batch_size_and_partial_aggregation_do_not_change_classifier(
    spark, monkeypatch, counted_terms
):
    def fit(session) -> TermClassifier:
        rows = [
            (text, float(n % 5 == 0))
            for n, text in generate_corpus(200, UNKNOWN_TOXIC_WORDS)
        ]
        rows += [("?" * n, 0.0) for n in range(20)]
        train_df = create_df(session, "text string, target double", rows).coalesce(1)
        return TermClassifier.fit(train_df, TrainingConfig(max_rows=100), {})

    baseline = fit(spark)
    assert baseline.weights.keys() >= set(UNKNOWN_TOXIC_WORDS)
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(
        "tillbook.llm.term_classifier._MAX_COUNTED_TERMS", counted_terms
    )
    assert fit(small_batch_session) == baseline


def test_mined_term_keeps_weight_when_absent_from_training_sample(spark):
    rare_term_docs = documents(
        spark, [(n, " ".join([*words(n, 40), "zork"])) for n in range(2000, 2040)]
    )
    # Sampling selects the texts with the lowest hashes, so these stay out of the sample.
    rare_term_docs = collect_sorted_rows(rare_term_docs.filter(F.xxhash64("text") > 0))
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (n, 1) for n, _ in rare_term_docs
    ]
    labels_df = create_df(spark, "doc_id long, toxic int", labels)
    docs_df = documents(
        spark, generate_corpus(1500, KNOWN_TOXIC_WORDS) + rare_term_docs
    )
    model = train_toxicity_model(
        docs_df, labels_df, limits=TrainingConfig(max_rows=300)
    )
    benign_text = " ".join(words("harmless", 40))
    assert predict_labels(spark, model, f"{benign_text} zork", benign_text) == [1, 0]


def test_labeling_functions_rerun_only_on_unlabeled_texts(spark):
    texts_processed = spark.sparkContext.accumulator(0)

    class CountingLabelingFunctions(LabelingFunctions):
        def vote(self, texts):
            texts_processed.add(sum(map(bool, texts.to_pylist())))
            return super().vote(texts)

    labeling_functions = CountingLabelingFunctions(
        ENGLISH_LABELING_FUNCTIONS.lexicons,
        ENGLISH_LABELING_FUNCTIONS.patterns,
        ENGLISH_LABELING_FUNCTIONS.faint,
    )
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, int(n % 5 == 0)) for n in range(100)]
    )
    docs_df = documents(spark, generate_corpus(500, KNOWN_TOXIC_WORDS))
    train_toxicity_model(
        docs_df, labels_df, labeling_functions, TrainingConfig(max_rows=50)
    )
    # All texts for the label model, the unlabeled ones for the term counts, and the sample.
    assert 500 + 400 <= texts_processed.value <= 500 + 400 + 50


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_are_low_without_toxic_training_data(spark, rows):
    model = train_toxicity_model(
        with_conflicting_columns(documents(spark, rows), "target", "pattern")
    )
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "predicted"
    )
    scored_df = score_toxicity(docs_df, model.classifier)
    assert_input_columns_preserved(scored_df)
    [(score, predicted)] = set(
        collect_sorted_rows(scored_df.select("score", "predicted"))
    )
    assert 0 < score < 0.3 and predicted == 0
    assert score_toxicity(docs_df.limit(0), model.classifier).isEmpty()


def test_held_out_metrics_meet_thresholds(spark):
    data_dir = sample_data_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    result_pdf = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    toxic_pdf, benign_pdf = (result_pdf[result_pdf.toxic == label] for label in (1, 0))
    pairwise_signs = np.sign(
        toxic_pdf.score.to_numpy()[:, None] - benign_pdf.score.to_numpy()
    )
    area_under_roc = (pairwise_signs.mean() + 1) / 2
    assert area_under_roc > 0.95
    assert toxic_pdf.predicted.mean() > 0.8 and benign_pdf.predicted.mean() < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    baseline = collect_sorted_rows(toxicity_scores(spark, data_dir))
    held_out_ids = {row[0] for row in baseline if row[1]}
    labels = read_parquet_rows(data_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels
    ]
    store(tmp_path, "labels", {"doc_id": "int64", "toxic": "int32"}, flipped_labels)
    doc_rows = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    store(tmp_path, "documents", {"doc_id": "int64", "text": "string"}, doc_rows[::-1])
    assert collect_sorted_rows(toxicity_scores(spark, str(tmp_path))) == baseline
