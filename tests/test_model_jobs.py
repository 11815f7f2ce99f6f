"""Model jobs with default settings meet accuracy thresholds on the sample tables."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from steadydose.plans import prediction, streams, training
from steadydose.plans.common_sql import DATED_PATIENT_EVENTS
from steadydose.plans.saved_models import resolve_model_store
from steadydose.plans.scoring_sql import PATIENT_MATRIX
from steadydose.schemas import (
    ADHERENCE,
    BEHAVIOUR_SCORES,
    MATRIX_SCORES,
    PRICE_SENSITIVITY,
)
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_sql, stopping_at

pytestmark = pytest.mark.slow


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return to_pandas(training.train_behaviour_models(spark, sample_dir)).set_index(
        "target"
    )


@pytest.fixture(scope="module")
def predicted(spark, sample_dir, trained):
    return prediction.predict_all_scores(spark, sample_dir)


def test_every_model_beats_mean_baseline(trained):
    rmse_ratio = trained.train_rmse / trained.baseline_rmse
    assert sorted(trained.index) == sorted(BEHAVIOUR_SCORES)
    assert (rmse_ratio < 1).all() and rmse_ratio[PRICE_SENSITIVITY] < 0.7


def test_low_income_predicts_higher_price_sensitivity(predicted):
    pdf = to_pandas(predicted)
    sensitivity = pdf[PRICE_SENSITIVITY]
    grade = pdf.annual_income_grade
    assert pdf[list(MATRIX_SCORES)].notna().all(axis=None)
    assert (
        sensitivity[grade == 1].mean() >= sensitivity[grade.isin([4, 5])].mean() + 0.2
    )


def test_prediction_does_not_refit(spark, sample_dir, predicted):
    store = resolve_model_store(spark, sample_dir, None)
    versions = (store.folder / f"{PRICE_SENSITIVITY}_predictor").names()
    single_score_df = prediction.predict_one_score(spark, sample_dir)
    assert_same_rows(single_score_df, predicted.select(*single_score_df.columns))
    assert (store.folder / f"{PRICE_SENSITIVITY}_predictor").names() == versions


def test_prediction_raises_when_explicit_model_dir_is_empty(
    spark, sample_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        prediction.predict_all_scores(spark, sample_dir, str(tmp_path))


def test_restarted_stream_matches_batch(
    spark, sample_dir, predicted, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "batch-1", True), pytest.raises(
        StreamingQueryException
    ):
        streams.stream_predictions(spark, sample_dir, str(tmp_path))
    streamed = streams.stream_predictions(spark, sample_dir, str(tmp_path))
    assert_same_rows(streamed, predicted.select(*streamed.columns))


def test_explanations_and_factors_report_same_score(spark, sample_dir, trained):
    explained = prediction.explain_adherence(spark, sample_dir).select(
        "request_id", ADHERENCE
    )
    factors = prediction.prediction_factors(spark, sample_dir)
    assert_same_rows(
        factors.where("contribution_rank = 10").select(*explained.columns), explained
    )
    by_request = to_pandas(factors).groupby("request_id")
    score_delta = (
        by_request.unrounded_adherence.first() - by_request.typical_adherence.first()
    )
    assert np.allclose(by_request.contribution.sum(), score_delta)


def test_income_grade_is_top_feature_for_price_sensitivity(spark, sample_dir, trained):
    importances = to_pandas(prediction.feature_importance(spark, sample_dir))
    top_features = (
        importances[importances.importance_rank == 1].set_index("target").feature
    )
    assert top_features[PRICE_SENSITIVITY] == "annual_income_grade"
    assert np.allclose(importances.groupby("target").importance.sum(), 1)


def test_adherence_search_ranks_models_and_evaluates_best(spark, sample_dir):
    leaderboard = to_pandas(training.search_adherence_model(spark, sample_dir))
    assert list(leaderboard.model_rank) == list(range(1, 11))
    assert (
        leaderboard.rmse.is_monotonic_increasing
        and leaderboard.algorithm.nunique() >= 2
    )
    assert leaderboard.rmse[0] < leaderboard.label_stddev[0] / 2

    (best,) = training.evaluate_adherence_model(spark, sample_dir).collect()
    split_counts = (
        to_pandas(training.train_test_split(spark, sample_dir))
        .groupby("side")[ADHERENCE]
        .count()
    )
    assert (best.train_rows, best.test_rows) == (
        split_counts["train"],
        split_counts["test"],
    )
    assert best.model_id == leaderboard.model_id[0] and best.r2 >= 0.7


def test_behaviour_search_saves_usable_best_models(spark, sample_dir, tmp_path):
    leaderboard = to_pandas(
        training.search_behaviour_models(spark, sample_dir, str(tmp_path))
    )
    best_models = leaderboard[leaderboard.saved_as.notna()].set_index("target")
    rmse_ratio = best_models.rmse / best_models.label_stddev
    assert len(leaderboard) == 40 and list(best_models.model_rank) == [1] * 4
    assert (rmse_ratio < 1.15).all() and rmse_ratio[PRICE_SENSITIVITY] < 0.7
    scored = to_pandas(prediction.predict_all_scores(spark, sample_dir, str(tmp_path)))
    assert scored[ADHERENCE].notna().all()
    importances = to_pandas(
        prediction.feature_importance(spark, sample_dir, str(tmp_path))
    )
    assert np.allclose(importances.groupby("target").importance.sum(), 1)


def test_cross_validated_errors_are_small_and_agree_across_attributes(
    spark, sample_dir, trained
):
    pdf = to_pandas(training.prediction_error_by_segment(spark, sample_dir))
    by_attribute = pdf.assign(squared=pdf.rmse**2 * pdf.row_count).groupby("attribute")
    rmse = (by_attribute.squared.sum() / by_attribute.row_count.sum()) ** 0.5
    assert (by_attribute.row_count.sum() == trained.train_rows[PRICE_SENSITIVITY]).all()
    assert np.allclose(rmse, rmse["state"])
    assert rmse["state"] < 0.7 * trained.baseline_rmse[PRICE_SENSITIVITY]

    out_of_fold = to_pandas(training.cross_validate_score_model(spark, sample_dir))
    errors = out_of_fold.prediction - out_of_fold.label
    assert (errors**2).mean() ** 0.5 == pytest.approx(rmse["state"])
    fold_shares = out_of_fold.drop_duplicates("id").fold.value_counts(normalize=True)
    assert (
        sorted(fold_shares.index) == [1, 2, 3, 4, 5]
        and fold_shares.between(0.15, 0.25).all()
    )


def test_boosting_reduces_training_error(spark, small_dir):
    curves = to_pandas(training.boosting_error_curve(spark, small_dir))
    errors = curves.pivot(index="target", columns="trees", values="train_rmse")
    assert errors.shape == (4, 100) and (errors[100] < errors[1]).all()
    assert list(curves.groupby("target").is_best.sum()) == [1] * 4


def test_predicted_adherence_correlates_with_observed(spark, data_root):
    backtest = to_pandas(
        training.backtest_predicted_adherence(spark, str(data_root / "sf0.1"))
    )
    test_pdf = backtest[backtest.side == "test"]
    assert test_pdf.predicted_adherence.corr(test_pdf.observed_adherence) >= 0.2
    assert (
        abs(test_pdf.predicted_adherence.mean() - test_pdf.observed_adherence.mean())
        <= 0.02
    )


def test_cold_start_scores_every_patient(spark, small_dir):
    imputed = prediction.cold_start_matrix(spark, small_dir)
    observed_sql = (
        f"SELECT id, adherence_score AS observed_adherence FROM ({PATIENT_MATRIX})"
    )
    assert_same_rows(
        imputed.select("id", "observed_adherence"), run_sql(small_dir, observed_sql)
    )
    assert to_pandas(imputed)[list(MATRIX_SCORES)].notna().all(axis=None)


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    pdf = to_pandas(training.patient_segments(spark, sample_dir))
    points = pdf[list(BEHAVIOUR_SCORES)]
    centroids = points.groupby(pdf.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert distances[pdf.index, pdf.segment].mean() <= 0.55 * points.var(ddof=0).sum()


def test_answered_reminders_have_higher_predicted_probability(spark, sample_dir):
    pdf = to_pandas(training.reminder_response_model(spark, sample_dir))
    answered, ignored = (
        pdf.probability[pdf.answered == label].to_numpy() for label in (1, 0)
    )
    area_under_curve = (np.sign(answered[:, None] - ignored).mean() + 1) / 2
    assert area_under_curve >= 0.6
    assert abs(pdf.probability.mean() - pdf.answered.mean()) <= 0.07


def test_edge_case_reminders_after_cutoff_get_valid_probability(spark, tmp_path):
    write_edge_case_tables(tmp_path, seed=5)
    predictions = training.reminder_response_model(spark, str(tmp_path))
    reminders_sql = f"""
        SELECT id AS reminder_id, patient_id, is_answered AS answered FROM {DATED_PATIENT_EVENTS}
        WHERE is_reminder AND event_time >= '2025-05-01'
          AND patient_id IN (SELECT id FROM patient_dtl)"""
    valid_df = predictions.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_same_rows(valid_df, run_sql(tmp_path, reminders_sql))
