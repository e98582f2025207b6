"""Tests for the traveller classifiers and the model comparison job."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from farelane.plans import travellers, travellers_sql
from tests.support import run_sql, to_sorted_tuples, write_tables


def compute_newton_probabilities(
    features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return class probabilities from a Newton fit minimizing summed log loss plus an L2 penalty of 0.5 * ||w||^2."""
    features = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros((labels.shape[1], features.shape[1]))
    is_penalized = np.ones_like(weights)
    is_penalized[:, -1] = 0
    for _ in range(30):
        exp_logits = np.exp(features @ weights.T)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = (probabilities - labels).T @ features + is_penalized * weights
        softmax_jacobian = probabilities[:, :, None] * (
            np.eye(len(weights)) - probabilities[:, None, :]
        )
        hessian = np.block(
            [
                [(features.T * partials) @ features for partials in jacobian_row]
                for jacobian_row in softmax_jacobian.T
            ]
        )
        weights -= np.linalg.lstsq(
            hessian + np.diag(is_penalized.ravel()), gradient.ravel()
        )[0].reshape(weights.shape)
    return probabilities


def test_logistic_regression_matches_newtons_method(spark, awkward_dir):
    users_pdf = (
        run_sql(travellers_sql.USER_FEATURE_VECTORS, awkward_dir)
        .sort_by("row_no")
        .to_pandas()
    )
    labels = pd.get_dummies(users_pdf.gender, dtype=float)
    features = np.column_stack(
        [
            pd.get_dummies(users_pdf.company_slot, dtype=float),
            np.stack(users_pdf.scaled),
        ]
    )
    expected = compute_newton_probabilities(features, labels.to_numpy())

    predictions = (
        travellers.fit_logistic_gender(spark, awkward_dir).toArrow().sort_by("row_no")
    )
    assert predictions["top_probability"].to_numpy() == pytest.approx(
        expected.max(axis=1), abs=1e-3
    )
    assert (
        predictions["predicted_gender"].to_pylist()
        == labels.columns[expected.argmax(axis=1)].tolist()
    )


def test_single_class_is_predicted_with_probability_one(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, users=[{"row_no": 1, "gender": "none"}, {"row_no": 2, "age": 30}]
    )
    assert to_sorted_tuples(travellers.fit_logistic_gender(spark, data_dir)) == [
        (1, "none", "none", 1.0)
    ]
