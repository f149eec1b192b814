"""Tests for the quality classifier, using clean and deliberately corrupted synthetic text."""

import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from strikewise.llm import quality
from strikewise.llm.quality import FourierFeatures, KernelRidge
from strikewise.llm.text_statistics import text_statistics
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
CORRUPTIONS = (
    lambda words: [word.upper() + "!!" for word in words],
    lambda words: [word + "$$$" for word in words],
    lambda words: words[:4] * len(words),
)


def generate_document(rng, is_good):
    syllables = ["ta", "ren", "mo", "is", "ul", "ke", "dra", "no", "vi"]
    words = [
        "".join(rng.choices(syllables, k=3)) for _ in range(rng.randrange(20, 200))
    ]
    return " ".join(words if is_good else rng.choice(CORRUPTIONS)(words)) + "."


def scores(docs, model):
    return dict(docs.select("doc_id", model.score()).collect())


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(10).normal(size=(30, 4))
    features = FourierFeatures.draw(np.ones(4), KernelRidge(20_000, bandwidth=2))(
        points
    )[:, :-1]
    squared_distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, means = quality.fit_isotonic_curve(
        [(3, 0, 2), (1, 0, 4), (4, 5, 5), (2, 2, 2)]
    )
    assert (knots.tolist(), means.tolist()) == ([1, 2, 3, 4], [0, 0.5, 0.5, 1])


def test_held_out_scores_are_accurate_and_calibrated_with_noisy_labels(
    spark, monkeypatch
):
    rng = random.Random(11)
    is_good = [rng.random() < 0.7 for _ in range(3000)]
    docs = table(
        spark,
        [(doc_id, generate_document(rng, good)) for doc_id, good in enumerate(is_good)],
    )
    noisy_labels = [
        (doc_id, int(is_good[doc_id] == (rng.random() < 0.9))) for doc_id in range(2400)
    ]
    labels_df = table(
        spark,
        [*noisy_labels, (2400, None), (2401, 7), (None, 0), (10**6, 0)],
        LABELS_SCHEMA,
    )
    scores_by_id = scores(docs, quality.fit_quality_model(docs, labels_df))

    held_out_ids = range(2400, 3000)
    assert (
        fmean(
            (scores_by_id[doc_id] >= 0.7) == is_good[doc_id] for doc_id in held_out_ids
        )
        > 0.98
    )
    for label, expected_mean in ((True, 0.9), (False, 0.1)):
        class_scores = [
            scores_by_id[doc_id] for doc_id in held_out_ids if is_good[doc_id] == label
        ]
        assert fmean(class_scores) == pytest.approx(expected_mean, abs=0.04)
    monkeypatch.setattr(quality, "ROWS_PER_PARTITION", 500)
    monkeypatch.setattr(quality, "fits_broadcast", lambda _: False)
    partitioned_model = quality.fit_quality_model(
        docs.repartition(8, "doc_id"), labels_df
    )
    assert scores(docs, partitioned_model) == pytest.approx(scores_by_id, abs=1e-5)


def test_edge_case_texts_are_scored_and_filter_preserves_columns_and_duplicates(spark):
    rng = random.Random(12)
    good_rows = [(doc_id, generate_document(rng, True)) for doc_id in range(10, 20)]
    docs = table(
        spark,
        [
            *good_rows,
            good_rows[0],
            *enumerate(EDGE_CASE_TEXTS),
            (None, "word " * 200_000),
        ],
    )
    for labels in ([], [(10, 1)], [(doc_id, 1) for doc_id, _ in good_rows]):
        model = quality.fit_quality_model(docs, create_df(spark, labels, LABELS_SCHEMA))
        scores_by_id = scores(docs, model)
        assert {doc_id for doc_id, score in scores_by_id.items() if score != 1} == {
            0,
            1,
            2,
        }
    filtered_df = quality.drop_low_quality(docs, model)
    assert (
        filtered_df.columns == docs.columns and filtered_df.count() == docs.count() - 3
    )


def test_aggregated_normal_equations_match_dense_ridge_solution(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_PARTITION", 50)
    rng = random.Random(14)
    settings = KernelRidge(features=32)
    labels = [rng.randrange(2) for _ in range(200)]
    texts = [generate_document(rng, label) for label in labels]
    labels_df = create_df(spark, list(enumerate(labels)), LABELS_SCHEMA)
    model = quality.fit_quality_model(
        table(spark, list(enumerate(texts))), labels_df, settings
    )
    statistics = np.array(list(text_statistics(pa.array(texts))))
    design_matrix = FourierFeatures.draw(statistics.std(axis=0), settings)(statistics)
    augmented_matrix = np.vstack([design_matrix, settings.penalty**0.5 * np.eye(33)])
    expected_weights = np.linalg.lstsq(
        augmented_matrix, np.append(labels, np.zeros(33))
    )[0]
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
