"""Tests for the quality and toxicity classifiers. The insults are made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staylake.llm import queries
from staylake.llm.convnet import ConvNet
from staylake.llm.quality_model import FtrlParams, fit_quality_model, score_quality
from staylake.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from staylake.llm.training import TrainingBudget, sample_examples
from staylake.sources.scans import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    documents_from_texts,
    generate_words,
    generate_sentence,
    stored,
)

# (query, label column, number of folds, held-out fold, score threshold)
CLASSIFIERS = [
    (queries.quality_scores, "quality", 4, 2, 0.7),
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
]


def make_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, label int")


@pytest.mark.parametrize(
    "query, name, folds, remainder, threshold", CLASSIFIERS, ids=["quality", "toxicity"]
)
def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_extract, tmp_path, query, name, folds, remainder, threshold
):
    rows = in_order(query(spark, medium_extract))
    labels = dict(stored(medium_extract, "labels", "doc_id", name))
    assert len(rows) == len(stored(medium_extract, "documents", "doc_id"))
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == remainder
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        >= 0.95
    )

    flipped_labels = {
        doc_id: 1 - label if doc_id in held_out else label
        for doc_id, label in labels.items()
    }
    pq.write_table(
        pa.table({"doc_id": list(flipped_labels), name: list(flipped_labels.values())}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_extract}/documents.parquet")
    assert in_order(query(spark, str(tmp_path))) == rows


def test_quality_model_generalizes_to_unseen_words_with_sparse_weights(spark):
    def generate_text(seed):
        return (
            " ".join(word for word in generate_words(10, seed) for _ in range(8))
            if seed % 4 == 0
            else generate_sentence(80, seed)
        )

    labels_df = make_labels_df(
        spark, ((seed, int(seed % 4 > 0)) for seed in range(200))
    )
    model = fit_quality_model(
        documents_from_texts([generate_text(seed) for seed in range(200)]), labels_df
    )
    rows = in_order(
        score_quality(
            documents_from_texts(
                [*map(generate_text, range(200, 240)), *EDGE_CASE_TEXTS]
            ),
            model,
        )
    )
    assert [row["score"] >= 0.7 for row in rows[:40]] == [
        seed % 4 > 0 for seed in range(200, 240)
    ]
    assert (
        all(0 <= row["score"] <= 1 for row in rows)
        and rows[40]["score"] == rows[41]["score"]
    )
    assert np.count_nonzero(model.weights) < 2000


def test_ftrl_weights_minimize_regularized_loss():
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.3, l2=0.2)
    grid = np.linspace(-2, 2, 4001)
    for z in (-2.0, 0.1, 1.5):
        loss = (
            z * grid
            + ftrl.l1 * abs(grid)
            + ((ftrl.beta + 2) / ftrl.alpha + ftrl.l2) * grid**2 / 2
        )
        assert ftrl.weights(np.array(z), np.array(4.0)) == pytest.approx(
            grid[loss.argmin()], abs=1e-3
        )


def test_detects_unseen_insult_variants_at_end_of_long_text(spark):
    rng = random.Random(0)
    word_lists = [generate_words(60, seed) for seed in range(300)]
    for words in word_lists[::5]:
        for i in rng.sample(range(60), 3):
            words[i] = "wazzock" + rng.choice(["", "s", "ish"])
    labels_df = make_labels_df(
        spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300))
    )
    model = fit_toxicity_model(
        documents_from_texts(list(map(" ".join, word_lists))), labels_df
    )
    clean_text = generate_sentence(100_000, 1000)
    unseen_df = documents_from_texts(
        [
            f"{clean_text} Wazzockery, you WAZZOCKING wazzocker!",
            clean_text,
            *EDGE_CASE_TEXTS,
        ]
    )
    toxic_row, *clean_rows = in_order(score_toxicity(unseen_df, model))
    assert toxic_row["score"] > 0.5 and all(
        0 <= row["score"] < 0.5 for row in clean_rows
    )


def test_backpropagation_matches_finite_differences():
    model, rng = ConvNet(), np.random.default_rng(1)
    embedding_ids = np.arange(40).reshape(4, 10)
    model.embeddings[:40] = rng.normal(0, 0.3, model.embeddings[:40].shape)
    dense_grads, sparse_indices, sparse_grads = model.gradients(embedding_ids, label=1)
    embedding_grads = np.zeros_like(model.embeddings[:40])
    np.add.at(embedding_grads, sparse_indices, sparse_grads)
    weights = [
        model.filters,
        model.filter_biases,
        model.output,
        model.output_bias,
        model.embeddings[:40],
    ]
    for tensor, gradient in zip(weights, [*dense_grads, embedding_grads], strict=True):
        index, losses = np.abs(gradient).argmax(), []
        for step in (1e-3, -2e-3):
            tensor.flat[index] += step
            losses.append(-np.log(model._forward(embedding_ids)[0]))
        tensor.flat[index] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.ravel(gradient)[index], rel=0.02
        )


def test_models_handle_missing_labels_or_documents(spark):
    unusable_labels_df = make_labels_df(spark, [(0, None), (None, 1), (99, 1)])
    quality_model = fit_quality_model(documents_from_texts(["a"]), unusable_labels_df)
    assert {
        row["score"]
        for row in in_order(
            score_quality(documents_from_texts(EDGE_CASE_TEXTS), quality_model)
        )
    } == {0.5}
    toxicity_model = fit_toxicity_model(documents([]), unusable_labels_df)
    assert all(
        row["score"] < 0.5
        for row in in_order(
            score_toxicity(documents_from_texts(EDGE_CASE_TEXTS), toxicity_model)
        )
    )


def test_sampling_respects_budget_and_deduplicates_documents(spark):
    rows = [
        *((doc_id, f"{doc_id:010}") for doc_id in range(100)),
        *[(0, f"{0:010}")] * 50,
        (100, "x" * 1000),
    ]
    labels_df = make_labels_df(spark, [*((doc_id, 0) for doc_id in range(101)), (0, 1)])
    full_sample = sample_examples(documents(rows), labels_df, TrainingBudget())
    assert (len(full_sample.texts), full_sample.labels.sum()) == (101, 1)
    assert (
        len(
            sample_examples(
                documents(rows), labels_df, TrainingBudget(max_examples=7)
            ).texts
        )
        == 7
    )
    assert (
        len(
            sample_examples(
                documents(rows), labels_df, TrainingBudget(max_bytes=255)
            ).texts
        )
        == 25
    )


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {"de": (0.1, 0.305), "fr": (0.705, 0.9), None: (0.2, 1.0)}
    rows = [
        (lang, scores[i % 2], i % 2)
        for lang, scores in scores_by_lang.items()
        for i in range(20)
    ]
    rows += [("es", 0.2, 1), ("es", 0.1, 0)]
    schema = "doc_id long, lang string, score double, label int"
    scored_df = create_local_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    flagged_rows = in_order(
        flag_toxic(
            scored_df.selectExpr("*", "9 AS threshold"),
            calibrate_thresholds(scored_df, scored_df),
        )
    )
    assert {row["lang"]: row["threshold"] for row in flagged_rows} == {
        "de": 0.3,
        "fr": 0.71,
        None: 0.5,
        "es": 0.5,
    }
    assert all(row["flagged"] == row["label"] for row in flagged_rows[:60])
