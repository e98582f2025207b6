"""Classifier selection and hyperparameter tuning with cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelane.models.learners import ClassForest, Learner, Logistic, settings_of
from farelane.models.training import ClassExperiment
from farelane.operators.profiles import build_traveller_features
from farelane.session import create_local_dataframe, run_concurrently
from farelane.sources.metric_reports import metrics_document
from farelane.storage.versions import VersionLog


class Candidate(NamedTuple):
    """A learner and the hyperparameter value that distinguishes it from other learners of the same type."""

    learner: Learner
    setting: int


# Order matters: ties are broken in favour of the earlier candidate.
CANDIDATES = (
    *[Candidate(Logistic(penalty=penalty), penalty) for penalty in (1, 100)],
    *[Candidate(ClassForest(max_depth=depth), depth) for depth in (8, 4)],
)

_RESULT_SCHEMA = (
    "model_name string, setting int, labelled_rows bigint, test_rows bigint, fold_macro_f1 array<double>, "
    "mean_macro_f1 double, is_best boolean, test_accuracy double, test_macro_f1 double, baseline double"
)


def tune_classifier(
    users: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    output: str,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate the gender classifiers, refit the best one and save it to `output/model`.

    All candidates use the same folds of the training set, and the one with the highest mean macro F1
    is selected. Only that candidate is evaluated on the held-out test set, so its test metrics are
    free of selection bias. Returns one row per candidate.
    """
    spark = users.sparkSession
    experiment = ClassExperiment(build_traveller_features(users, flights, hotels))
    splits = experiment.folds(folds)
    fit_tasks = [
        partial(split.trial, learner) for split in splits for learner, _ in candidates
    ]
    # Forests cache data per row and tree. One large fold saturates the cores, so run those sequentially to limit memory.
    batches = batched(
        fit_tasks, len(candidates) if splits[0].training.is_large else len(fit_tasks)
    )
    trials_by_fold = batched(
        [trial for batch in batches for trial in run_concurrently(spark, batch)],
        len(candidates),
    )
    scores = [
        [trial.exact["macro_f1"] or 0.0 for trial in trials]
        for trials in zip(*trials_by_fold, strict=True)
    ]
    best_idx = max(range(len(candidates)), key=lambda idx: fmean(scores[idx]))

    learner, setting = candidates[best_idx]
    final_trial = experiment.trial(learner)
    results = {
        learner.name: {
            name: final_trial.reported[name] for name in ("accuracy", "macro_f1")
        }
    }
    tuning_metadata = {
        "setting": setting,
        "parameters": settings_of(learner),
        "fold_macro_f1": scores[best_idx],
    }
    report = (
        metrics_document(learner.name, results, final_trial.reported["baseline"])
        | tuning_metadata
    )
    VersionLog(spark, f"{output}/model").commit(
        partial(final_trial.bundle.save, metrics=report)
    )

    def build_row(idx: int, candidate: Candidate) -> tuple:
        row_counts = (
            experiment.training.size + final_trial.exact["labelled_rows"],
            final_trial.exact["labelled_rows"],
        )
        test_metrics = [
            final_trial.exact[name] if idx == best_idx else None
            for name in ("accuracy", "macro_f1", "baseline")
        ]
        return (
            candidate.learner.name,
            candidate.setting,
            *row_counts,
            scores[idx],
            fmean(scores[idx]),
            idx == best_idx,
            *test_metrics,
        )

    return create_local_dataframe(
        spark, [build_row(*item) for item in enumerate(candidates)], _RESULT_SCHEMA
    )
