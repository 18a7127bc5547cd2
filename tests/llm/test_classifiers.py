"""Tests for classifier gradients, held-out accuracy and edge cases. Toxic words are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.build import make_df
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, generate_text, with_edge_case_rows
from tillworks.llm import gru, language, quality, queries, toxicity
from tillworks.llm.language import fit_languages
from tillworks.llm.quality import QualityModel, fit_quality
from tillworks.llm.toxicity import fit_toxicity
from tillworks.llm.training import SampleLimits, sample_by_label

LABEL_SCHEMA = "doc_id long, label int"


def assert_gradient(
    loss_fn: Callable[[], float], values: np.ndarray, gradient: np.ndarray
) -> None:
    step = 1e-6 * np.random.default_rng(0).normal(size=values.shape)
    values += step
    loss_plus = loss_fn()
    values -= 2 * step
    loss_minus = loss_fn()
    values += step
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient * step).sum(), rel=1e-4
    )


def generate_toxic_text(seed: int, num_words: int, suffix: str) -> str:
    words = generate_text(seed, num_words).split()
    words.insert(random.Random(seed).randrange(num_words), f"Grobnak{suffix}!")
    return " ".join(words)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, 5 if n % 2 else 50)) for n in range(200)] + [
        (300, "copy"),
        (301, "copy"),
    ]
    parity_labels = [(n, n % 2) for n in range(200)]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [*parity_labels, (300, 2), (301, 2), (5, None)]
    )
    docs = documents(spark, rows)
    limits = SampleLimits(rows=20, text_bytes=2_000)
    sample = sample_by_label(docs.select("doc_id", "text"), labels_df, limits).collect()
    sample_counts = Counter((row.label, row.population) for row in sample)
    assert sample_counts == {(0, 100): 4, (1, 100): 20, (2, 2): 1}
    assert_same_rows(
        sample_by_label(docs["doc_id", "text"].repartition(5), labels_df, limits),
        sample,
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        n: rng.normal(size=w.shape) for n, w in gru.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 5))
    d_logits = rng.normal(size=5)
    gradients, d_inputs = gru.backward(weights, gru.forward(weights, inputs), d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        assert_gradient(
            lambda: gru.forward(weights, inputs).logits @ d_logits, values, gradient
        )


def test_detects_unseen_toxic_word_at_any_position():
    texts = [generate_text(n, 80) for n in range(300)]
    texts += [generate_toxic_text(n, 80, generate_text(n, 1)) for n in range(300, 400)]
    model = toxicity.train(pa.array(texts), np.repeat([0, 1], [300, 100]))
    words = generate_text(999, 70).split()
    long_text = generate_text(1_000, 60_000)
    toxic_texts = [" ".join([*words[:i], "grobnakish", *words[i:]]) for i in range(71)]
    assert (
        min(
            model.score_batch(
                pa.array([*toxic_texts, f"{long_text} grobnakish"])
            ).to_pylist()
        )
        > 0.5
    )
    assert (
        max(model.score_batch(pa.array([" ".join(words), long_text, ""])).to_pylist())
        < 0.5
    )


def test_factorisation_machine_matches_pairwise_sum_and_finite_differences():
    rows = [
        {"text": text, "metadata": ["a", "b"]}
        for text in (generate_text(1, 9), "x x Y!\n1", "")
    ]
    features = quality.extract_features(pa.array(rows))
    rng = np.random.default_rng(2)
    num_stats = features.structure.shape[1]
    shapes = {"hashed": (1 << 15, 4), "structure": (num_stats, 4), "bias": 1}
    weights = {name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()}
    model = QualityModel(weights, np.zeros(num_stats), np.ones(num_stats), ())
    for row, logit in enumerate(model.evaluate(features)[0]):
        row_slice = slice(*features.bounds[row : row + 2])
        values = np.append(features.values[row_slice], model.standardise(features)[row])
        terms = np.vstack(
            [weights["hashed"][features.buckets[row_slice]], weights["structure"]]
        )
        terms = terms * values[:, None]
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert logit == pytest.approx(
            weights["bias"][0] + terms[:, 0].sum() + interactions
        )

    def compute_loss() -> float:
        logits = model.evaluate(features)[0]
        return (np.logaddexp(0, logits) - labels * logits).sum()

    labels = np.array([1, 0, 1])
    for name, gradient in model.gradients(features, labels, np.ones(3)).items():
        assert_gradient(compute_loss, weights[name], gradient)


def test_quality_model_learns_interaction_between_metadata_columns(spark):
    rows = [(n, f"text {n}", n % 2, None if n % 4 < 2 else "b") for n in range(200)]
    docs = make_df(spark, "doc_id long, text string, kind int, site string", rows)
    labels_df = docs.selectExpr("doc_id", "int((kind = 0) = (site IS NULL)) AS label")
    model = fit_quality(
        docs, labels_df.filter("doc_id < 160"), metadata=["kind", "site"]
    )
    assert_same_rows(
        docs.select("doc_id", (model.score() > 0.5).cast("int")), labels_df
    )


@pytest.mark.parametrize(
    ("query", "label", "flagged", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", 1, 0.88),
        (queries.quality_scores, "quality", 0, 0.95),
    ],
)
def test_held_out_f1_meets_threshold(spark, data_dir, query, label, flagged, least_f1):
    sf_dir = str(data_dir / "sf0.1")
    scored_df = query(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )
    is_positive = (
        np.array(scored_df.filter("held_out").select(label, "predicted").collect())
        == flagged
    )
    assert 2 * is_positive.all(axis=1).sum() / is_positive.sum() >= least_f1


def test_held_out_language_accuracy_meets_threshold(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    predictions_df = queries.document_languages(spark, sf_dir).filter("held_out")
    predictions_df = predictions_df.join(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id"
    )
    accuracy, rejection_rate = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.03


def test_ngram_counts_are_independent_of_tile_size(monkeypatch):
    counter = language._NgramCounter()
    text = generate_text(1, 200)
    expected = np.stack(counter.count(text))
    for tile_size in (5, len(text), len(text) + 1):
        monkeypatch.setattr(language, "_TILE_CHARS", tile_size)
        assert (np.stack(counter.count(text)) == expected).all()


def test_unknown_language_is_rejected_and_text_without_letters_is_undetermined(spark):
    alphabets = {"aa": "abcde", "vv": "vwxyz"}
    rows = [
        (n, generate_text(n, 30, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 30)
    ]
    rows += [
        rows[0],
        (70, None, "aa"),
        (71, "abc", None),
        (None, "abc", "aa"),
        (72, "12 !", "zz"),
    ]
    model = fit_languages(make_df(spark, "doc_id long, text string, lang string", rows))
    texts = [
        generate_text(99, 30, "ABCDE"),
        f"{generate_text(1, 99, 'ab')} {generate_text(2, 90_000, 'vwxyz')}",
    ]
    texts += ["привет мир", None, "", "12 !"]
    result_rows = documents(spark, enumerate(texts)).select(model.identify()).collect()
    predictions = [prediction for (prediction,) in result_rows]
    assert [prediction.language for prediction in predictions] == [
        "aa",
        "vv",
        *["und"] * 4,
    ]
    assert predictions[2].nearest in alphabets and set(predictions[3:]) == {
        ("und", "und", 0.0)
    }


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark, fit):
    rows = with_edge_case_rows([generate_text(1, 30_000)])
    labels = [(n, n % 2) for n in range(9)] + [
        (900, 1),
        (900, 0),
        (None, 1),
        (3, None),
        (4, 7),
    ]
    docs = documents(spark, rows)
    scored_rows = docs.select(
        "text", fit(docs, make_df(spark, LABEL_SCHEMA, labels)).score()
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and len(scores) == len(set(scored_rows))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_models_fitted_on_empty_input_return_defaults(spark):
    empty_df = make_df(spark, "doc_id long, text string, lang string", [])
    labels_df = make_df(spark, LABEL_SCHEMA, [])
    prediction_cols = [
        fit(empty_df, labels_df).score() for fit in (fit_toxicity, fit_quality)
    ]
    prediction_cols.append(fit_languages(empty_df).identify().nearest)
    assert_same_rows(
        documents(spark, [(1, "text")]).select(*prediction_cols), [(0.0, 0.5, "und")]
    )
    assert empty_df.select(*prediction_cols).collect() == []
