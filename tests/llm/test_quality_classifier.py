import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from rowtide.llm import queries
from rowtide.llm.ordinal import SparseFeatures, OrdinalModel, penalised_loss
from rowtide.llm.quality_classifier import QualityClassifier
from tests.llm.corpus import documents, prose

RATING_SCHEMA = "doc_id long, grade int"


def make_dense_features(matrix):
    num_rows, num_cols = matrix.shape
    return SparseFeatures(
        np.tile(np.arange(num_cols), num_rows),
        matrix.ravel(),
        np.full(num_rows, num_cols),
    )


def test_every_row_has_monotonic_probabilities(spark, tables):
    rows = queries.quality_classifier(spark, tables.folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in tables.docs
    )
    for row in rows:
        assert 0 <= row.p_good <= row.p_well_written <= 1 and row.kept is (
            row.p_good > 0.5
        )
        assert row.expected_grade == pytest.approx(row.p_good + row.p_well_written)


def test_accuracy_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = queries.quality_classifier(spark, data_dir).filter("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    grades = np.array([row.quality * (2 - row.toxic) for row in rows])
    is_kept = np.array([row.kept for row in rows])
    assert np.mean(np.rint([row.expected_grade for row in rows]) == grades) > 0.95
    assert is_kept[grades == 2].mean() > 0.98
    assert is_kept[grades == 0].mean() < 0.02
    # Looser bound: the ratings have only a dozen examples per toxic word in low-resource languages.
    assert is_kept[grades == 1].mean() < 0.25


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    loss_args = (
        make_dense_features(rng.normal(size=(40, 5))),
        rng.integers(0, 4, 40),
        4,
        0.3,
    )
    params = rng.normal(size=8)
    numerical_gradient = [
        (
            penalised_loss(params + step, *loss_args)[0]
            - penalised_loss(params - step, *loss_args)[0]
        )
        / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert penalised_loss(params, *loss_args)[1] == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_fit_recovers_weights_and_thresholds_for_five_grades():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-2, -0.5, 0, 3]
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    model = OrdinalModel.fit(
        make_dense_features(matrix),
        grades,
        grade_count=5,
        spreads=np.array([20.0, 5, 1]),
    )
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_uniform_distribution_without_valid_ratings(spark):
    docs_df = documents(spark, [(1, prose(1)), (2, None)])
    ratings_df = spark.createDataFrame(
        [(1, None), (1, 4), (None, 0), (7, 0)], RATING_SCHEMA
    )
    for row in (
        QualityClassifier.fit(docs_df, ratings_df, grade_count=4)
        .grade(docs_df)
        .collect()
    ):
        assert row.tail_probabilities == pytest.approx([1, 0.75, 0.5, 0.25], abs=0.01)


def test_fit_uses_same_bounded_sample_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(n, f"{prose(n, 9)} grade{n % 3}") for n in range(100)])
    ratings_df = docs_df.selectExpr("doc_id", "doc_id % 3 AS grade")
    sampled_model = QualityClassifier.fit(
        docs_df.repartition(3), ratings_df, 3, max_examples=40
    ).model
    sample_df = ratings_df.orderBy(xxhash64("doc_id")).limit(40)
    assert (
        sampled_model.weights
        == QualityClassifier.fit(docs_df, sample_df, 3).model.weights
    ).all()
    assert sampled_model.weights.any()
