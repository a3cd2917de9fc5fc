"""Tests for ML scoring: holdout accuracy, label leakage, edge cases and sparse training data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from countersign.plans.forecasts.late_tasks import predict_late_tasks
from countersign.plans.forecasts.outliers import unusual_reviews
from countersign.plans.forecasts.review_duration import predict_review_duration
from countersign.session import create_sibling_session
from tests.awkward import generate_edge_case_tables
from tests.rows import association, review
from tests.support import at, create_duckdb_connection, rows_of, write_inputs

CUTOFF = at("2024-01-01")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_late_task_auc_meets_task_type_baseline(spark, sample_root, size):
    data_dir = str(sample_root / size)
    tasks = pd.read_parquet(f"{data_dir}/fact_task.parquet")
    tasks = tasks.dropna(subset=["start_date", "due_date", "end_date"])
    tasks["late"] = tasks.end_date > tasks.due_date
    train = tasks[(tasks.start_date < CUTOFF) & (tasks.end_date < CUTOFF)]
    scored = tasks.merge(predict_late_tasks(spark, data_dir).toPandas())
    late_rate = scored.task_type_id.map(train.groupby("task_type_id").late.mean())
    baseline_auc = area_under_roc(late_rate.fillna(train.late.mean()), scored.late)
    assert area_under_roc(scored.late_probability, scored.late) >= baseline_auc - 0.01


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_duration_predictions_beat_median_baseline(spark, sample_root, size):
    data_dir = str(sample_root / size)
    closed_reviews = create_duckdb_connection(data_dir).sql("""
        SELECT dsr_id, dsr_closure_date,
            ln(1 + epoch(dsr_closure_date - audit_created_date_time) / 86400) AS log_days
        FROM fact_dsr
        WHERE is_active = '1' AND dsr_closure_date >= audit_created_date_time
        """).df()
    median = closed_reviews[closed_reviews.dsr_closure_date < CUTOFF].log_days.median()
    scored = closed_reviews.merge(predict_review_duration(spark, data_dir).toPandas())
    mae = (np.log1p(scored.predicted_days) - scored.log_days).abs().mean()
    assert mae <= 0.8 * (median - scored.log_days).abs().mean()


@pytest.mark.parametrize(
    ("job", "table", "start", "outcome", "needed"),
    [
        (
            predict_late_tasks,
            "fact_task",
            "start_date",
            "end_date",
            lambda row: row["due_date"],
        ),
        (
            predict_review_duration,
            "fact_dsr",
            "audit_created_date_time",
            "dsr_closure_date",
            lambda row: row["is_active"] == "1",
        ),
    ],
    ids=["late_tasks", "review_duration"],
)
def test_edge_case_rows_are_scored_without_label_leakage(
    spark, tmp_path, job, table, start, outcome, needed
):
    tables = generate_edge_case_tables(seed=3)
    holdout = [
        row
        for row in tables[table]
        if row[start] and row[start] >= CUTOFF and needed(row)
    ]
    scores = rows_of(job(spark, write_inputs(tmp_path / "known", **tables)))
    assert len(dict(scores)) == len(scores) == len(holdout)
    assert all(np.isfinite(score) and score >= 0 for _, score in scores)

    for row in holdout:
        row[outcome] = None
    unlabeled_scores = rows_of(job(spark, write_inputs(tmp_path / "hidden", **tables)))
    assert dict(unlabeled_scores) == pytest.approx(dict(scores))


def test_late_tasks_are_scored_in_session_with_observed_metrics(spark, deliver):
    train_dates = {"start_date": at("2023-05-01"), "due_date": at("2023-05-03")}
    holdout_dates = {"start_date": CUTOFF, "due_date": at("2024-01-03")}
    data_dir = deliver(
        fact_task=[
            {
                "task_id": 1,
                "task_type_id": 1,
                "end_date": at("2023-05-02"),
                **train_dates,
            },
            {
                "task_id": 2,
                "task_type_id": 2,
                "end_date": at("2023-05-04"),
                **train_dates,
            },
            {"task_id": 3, "task_type_id": 1, **holdout_dates},
            {"task_id": 4, "task_type_id": 2, **holdout_dates},
        ]
    )
    session = create_sibling_session(spark)
    session.range(1).observe(Observation(), count("*")).collect()
    scores = dict(rows_of(predict_late_tasks(session, data_dir)))
    assert list(scores) == [3, 4] and 0 < scores[3] < 0.5 < scores[4] < 1


def test_single_training_row_gives_constant_prediction(spark, deliver):
    due = at("2023-05-02")
    data_dir = deliver(
        fact_task=[
            {
                "task_id": 1,
                "start_date": at("2023-05-01"),
                "end_date": due,
                "due_date": due,
            },
            {"task_id": 2, "start_date": CUTOFF, "due_date": due},
        ],
        fact_dsr=[
            review(1, audit_created_date_time=at("2023-04-29"), dsr_closure_date=due),
            review(2, audit_created_date_time=CUTOFF),
        ],
    )
    assert rows_of(predict_late_tasks(spark, data_dir)) == [(2, pytest.approx(1 / 3))]
    assert rows_of(predict_review_duration(spark, data_dir)) == [(2, pytest.approx(3))]


def test_injected_outliers_rank_first_with_expected_reasons(spark, deliver):
    rng = random.Random(4)

    def make_row(dsr_id, days=None, **overrides):
        closed_at = CUTOFF + timedelta(days or rng.uniform(8, 30))
        timestamps = {"audit_created_date_time": CUTOFF, "dsr_closure_date": closed_at}
        user_ids = {"dsr_submitter_id": dsr_id % 3, "dsr_reviewer_id": 10 + dsr_id % 2}
        return review(dsr_id, **timestamps | user_ids | overrides)

    outliers = [make_row(1, days=-40), make_row(2, dsr_acknowledge_by=10), make_row(3)]
    inliers = [
        *map(make_row, range(10, 300)),
        make_row(4, dsr_closure_date=None),
        make_row(5, is_active="0"),
    ]
    links = [association(i, 3) for i in range(50)]
    data_dir = deliver(fact_dsr=outliers + inliers, rel_dsr_association=links)
    ranked = rows_of(
        unusual_reviews(spark, data_dir), "audit_rank", "score", "dsr_id", "reasons"
    )

    assert [row[0] for row in ranked] == list(range(1, len(outliers + inliers) + 1))
    assert [row[1] for row in ranked] == sorted(
        (row[1] for row in ranked), reverse=True
    )
    top_reasons = {dsr_id: reasons.split(",")[0] for *_, dsr_id, reasons in ranked[:3]}
    assert top_reasons == {
        1: "whole_days",
        2: "reviewer_acknowledges",
        3: "associations",
    }


def test_inactive_reviews_are_ranked_with_all_reasons(spark, deliver):
    roles = ["dsr_submitter_id", "dsr_reviewer_id", "dsr_acknowledge_by"]
    inliers = [review(i, **dict(zip(roles, [1, 2, 3]))) for i in range(2, 40)]
    outlier = review(1, is_active="0", **dict.fromkeys(roles, 9))
    ranked = sorted(
        unusual_reviews(spark, deliver(fact_dsr=[outlier, *inliers])).collect()
    )
    assert len(ranked) == 39 and (ranked[0].dsr_id, ranked[0].is_active) == (1, "0")
    assert len(ranked[0].reasons.split(",")) > 3
