"""Tests for small models trained on synthetic patients with a known signal."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Row
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id, when

from steadydose.ml import evaluation, explanation, search, segments, splits, training
from steadydose.ml.encoding import BINS_COL, FEATURES_COL, fit_encoder
from steadydose.ml.features import (
    CATEGORICAL_FEATURES,
    DEMOGRAPHIC_FEATURES,
    select_features,
)
from steadydose.ml.model import (
    ROWS_PER_TASK_KEY,
    with_model_predictions,
    build_training_set,
    build_training_sets,
)
from steadydose.ml.prediction import (
    impute_missing_scores,
    predict_all_scores,
    predict_score,
)
from steadydose.ml.store import ModelStore
from steadydose.plans.saved_models import get_run_model_store
from steadydose.schemas import (
    ADHERENCE,
    AWARENESS,
    BEHAVIOUR_SCORES,
    COVERAGE_CONFUSION,
    MATRIX_SCORES,
    NEW_PATIENT_SCHEMA,
    PRICE_SENSITIVITY,
    REFILL_REMINDER,
)
from steadydose.session import session_settings
from steadydose.streaming import predictions as streamed
from steadydose.streaming.sources import file_stream
from tests.awkward_tables import MATRIX_SCHEMA, write_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_same_rows, column, frame, records

SMALL_BOOSTING_LEARNER = training.BoostingSettings(trees=3, depth=3)
ZIP_CODES = {"00501": 0.1, "00502": 0.9, "00503": 0.2, None: 0.6}

NULL_ATTRIBUTES = dict.fromkeys(explanation.REQUEST_ATTRIBUTES.values())
REQUEST = {
    "request_id": 1,
    "age": 30,
    "gender": "Female",
    "state": "WV",
    "city": "Alder",
    "zip_code": 502,
    "income_grade": 4,
    "condition": "acute",
    "no_of_dependents": 0,
    "occupation": "100% {baker} %s",
    "marital_status": "Single",
}


@pytest.fixture(scope="module")
def matrix(spark):
    """Synthetic patient matrix with known relationships between features and scores.

    Price sensitivity depends on income grade, awareness on zip code and coverage confusion
    on age. The refill reminder score is constant.
    """
    rng = np.random.default_rng(0)
    rows = []
    for n in range(800):
        grade = int(rng.choice([1, 1, 2, 3, 4]))
        age = int(rng.choice([30, 50, 70]))
        zip_code = rng.choice([*ZIP_CODES, "00501"])
        price_sensitivity = round((4 - grade) * 0.25 + rng.integers(3) / 100, 2)
        rows.append(
            {
                "id": n // 2,
                "name": f"Patient {n}",
                "city": f"Town {n}",
                "age": age,
                "zip_code": zip_code,
                "annual_income_grade": rng.choice([f"{grade}", f" {grade}.0"]),
                PRICE_SENSITIVITY: price_sensitivity if n % 20 else None,
                AWARENESS: ZIP_CODES[zip_code],
                COVERAGE_CONFUSION: age / 100,
                REFILL_REMINDER: 0.5,
                ADHERENCE: round(0.8 - price_sensitivity / 2, 2) if n % 20 else None,
            }
        )
    return frame(spark, rows, MATRIX_SCHEMA)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return ModelStore(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def models(matrix, store):
    return training.fit_behaviour_models(
        matrix, boosting=SMALL_BOOSTING_LEARNER, store=store
    )


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=4)
    return lambda name: spark.read.parquet(str(data_dir / f"{name}.parquet"))


def compute_weighted_score(row: dict) -> float:
    return round(
        0.25 * (1 - row[REFILL_REMINDER])
        + 0.2 * (1 - row[PRICE_SENSITIVITY])
        + 0.2 * (1 - row[AWARENESS])
        + 0.15 * (1 - row[COVERAGE_CONFUSION])
        + 0.2 * row["demographic_score"],
        2,
    )


def with_corrupted_scores(matrix, condition):
    corrupted = {
        n: when(condition, 1 - col(n)).otherwise(col(n)) for n in BEHAVIOUR_SCORES
    }
    return matrix.withColumns(corrupted)


def test_split_is_uniform_and_independent_of_folds(spark):
    ids = spark.range(7_000_000_000, 7_000_040_000)
    train_share = avg(splits.is_train().cast("int")).alias("share")
    for group_key in (
        col("id") < 7_000_020_000,
        splits.fold_number(5),
        splits.is_train(seed=1),
    ):
        for row in (
            ids.groupBy(group_key).agg(train_share, count("*").alias("n")).collect()
        ):
            assert abs(row.share - 0.8) < 1.6 / math.sqrt(row.n)


def test_split_is_consistent_per_id_regardless_of_row_order(awkward):
    matrix = awkward("prior_matrix")
    split_df = splits.with_train_test_split(matrix)
    assert_same_rows(splits.with_train_test_split(matrix.repartition(7)), split_df)
    assert set(
        column(split_df.select("id", "side").distinct().groupBy("id").count(), "count")
    ) == {1}


def test_features_exclude_identifiers_and_target(matrix, models):
    assert select_features(matrix, ADHERENCE) == sorted(
        [*DEMOGRAPHIC_FEATURES, *BEHAVIOUR_SCORES]
    )
    assert all(
        model.encoder.features == sorted(DEMOGRAPHIC_FEATURES)
        for model in models.values()
    )


def test_training_learns_known_signal(matrix, models):
    report = {
        row["target"]: row
        for row in records(training.build_training_report(matrix, models))
    }
    assert report[PRICE_SENSITIVITY]["train_rows"] == 760
    for target in (PRICE_SENSITIVITY, AWARENESS, COVERAGE_CONFUSION):
        assert report[target]["train_rmse"] < 0.1 * report[target]["baseline_rmse"]


def test_training_requires_labels(matrix):
    with pytest.raises(ValueError, match="no rows with"):
        training.fit_behaviour_model(
            matrix.where(col(ADHERENCE).isNull()), PRICE_SENSITIVITY
        )


def test_single_row_category_does_not_leak_label(matrix):
    model = build_training_set(matrix, ["city"], AWARENESS).fit(DecisionTreeRegressor())
    assert len(set(column(model.predict(matrix), "prediction"))) == 1


def test_model_fits_without_categorical_features(matrix):
    model = build_training_set(matrix, ["age"], COVERAGE_CONFUSION).fit(
        LinearRegression()
    )
    assert column(predict_score({"age": 60}, "score", model), "score") == [0.6]


def test_categories_use_smoothed_target_encoding(spark):
    labels = {"Zoë 🙂": 1.0, 'a="b"': 0.0, "": 0.2, None: 0.8}
    rows = [*labels.items()] * 30 + [("rare", 0.5)]
    encoder = fit_encoder(
        spark.createDataFrame(rows, "city string, y double"), ["city"], "y"
    )
    input_df = spark.createDataFrame(
        [(city,) for city in (*labels, "rare", "new")], "city string"
    )
    expected = [(30 * label + 10 * 0.5) / 40 for label in labels.values()] + [0.5, 0.5]
    assert [
        row[FEATURES_COL][0] for row in encoder.encode(input_df).collect()
    ] == pytest.approx(expected)


def test_high_cardinality_encoding_retains_rarest_category(spark):
    common_df = spark.range(21 * 100_500).selectExpr(
        "string(id % 100500) AS city", "0.0D AS y"
    )
    train_df = common_df.union(spark.range(20).selectExpr("'rarest'", "1.0D"))
    encoder = fit_encoder(train_df, ["city"], "y")
    assert encoder.levels.count() == 100_501
    (row,) = encoder.encode(spark.sql("SELECT 'rarest' AS city")).collect()
    assert row[FEATURES_COL][0] == pytest.approx(20 / 30, abs=1e-4)


def test_encoding_is_unchanged_when_vocabulary_is_too_large_to_broadcast(spark, matrix):
    encoder = fit_encoder(matrix, ["age", "zip_code", "annual_income_grade"], AWARENESS)
    expected = dict(encoder.encode(matrix).select("name", FEATURES_COL).collect())
    with session_settings(spark, LARGE_DATA_CONF):
        assert (
            dict(encoder.encode(matrix).select("name", FEATURES_COL).collect())
            == expected
        )


def test_fit_is_independent_of_partitioning_and_row_order(spark, data_root):
    train_df = spark.read.parquet(str(data_root / "sf0.1" / "prior_matrix.parquet"))
    new_patients = spark.read.parquet(str(data_root / "sf0.1" / "new_patients.parquet"))

    def fit_predict(df, rows_per_task: int, num_partitions: int):
        with session_settings(spark, {ROWS_PER_TASK_KEY: str(rows_per_task)}):
            training_set = build_training_set(df, DEMOGRAPHIC_FEATURES, AWARENESS)
            assert (
                training_set.vectors.select(spark_partition_id()).distinct().count()
                == num_partitions
            )
            model = training_set.fit(training.BoostingSettings(trees=8).regressor())
        return predict_score(new_patients, AWARENESS, model).select("row_id", AWARENESS)

    reordered_df = train_df.repartition(7).sortWithinPartitions("name")
    assert_same_rows(
        fit_predict(reordered_df, 4_000, 4), fit_predict(train_df, 100_000, 1)
    )


def test_training_sets_for_all_targets_share_one_scan(spark, matrix):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = matrix.mapInArrow(count_rows, matrix.schema)
    training_sets = build_training_sets(
        instrumented_df, DEMOGRAPHIC_FEATURES, BEHAVIOUR_SCORES
    )
    assert [
        training_sets[name].vectors.count() for name in (PRICE_SENSITIVITY, AWARENESS)
    ] == [760, 800]
    assert rows_read.value == 800


def test_numeric_zip_codes_match_strings_and_null_is_a_category(spark, models):
    patients = frame(
        spark, [{"zip_code": code} for code in (501, 502, None)], NEW_PATIENT_SCHEMA
    )
    scored = predict_score(patients, AWARENESS, models[AWARENESS])
    assert column(scored, AWARENESS) == [0.1, 0.9, 0.6]


def test_reloaded_models_match_fitted_models_on_edge_cases(awkward, models, store):
    patients = awkward("new_patients")
    scored = predict_all_scores(patients, store.load_all())
    assert_same_rows(scored, predict_all_scores(patients, models))
    assert_same_rows(scored.select(*patients.columns), patients)
    assert all(row[ADHERENCE] == compute_weighted_score(row) for row in records(scored))


def test_models_share_one_join_per_categorical_feature(matrix, models, capsys):
    predict_all_scores(matrix, models).explain("formatted")
    assert capsys.readouterr().out.count(") BroadcastHashJoin") == len(
        CATEGORICAL_FEATURES
    )


def test_combined_predictions_match_sequential_with_different_vocabularies(
    spark, matrix
):
    zip_subset_df = matrix.where("zip_code <> '00502'")
    training_sets = {
        "all": build_training_set(
            matrix, ["annual_income_grade", "zip_code"], AWARENESS
        ),
        "some": build_training_set(zip_subset_df, ["age", "zip_code"], AWARENESS),
    }
    fitted = {
        name: dataset.fit(DecisionTreeRegressor())
        for name, dataset in training_sets.items()
    }
    expected = (
        fitted["some"].predict(fitted["all"].predict(matrix, "all"), "some").toArrow()
    )
    assert expected["all"] != expected["some"]
    for settings in {}, LARGE_DATA_CONF:
        with session_settings(spark, settings):
            assert_same_rows(with_model_predictions(matrix, fitted), expected)


def test_training_handles_edge_case_rows(awkward):
    matrix = awkward("prior_matrix")
    model = training.fit_behaviour_model(matrix, AWARENESS, SMALL_BOOSTING_LEARNER)
    assert all(map(math.isfinite, column(model.predict(matrix), "prediction")))


def test_models_are_not_reused_after_score_table_overwrite(matrix, warehouse):
    def get_store_path() -> str:
        return get_run_model_store(warehouse.read("scores")).folder.path

    warehouse.write("scores", matrix)
    initial_path = get_store_path()
    assert get_store_path() == initial_path
    warehouse.write("scores", matrix.limit(10))
    assert get_store_path() != initial_path


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="awareness_score_predictor"):
        ModelStore(spark, str(tmp_path)).load(AWARENESS)


@pytest.mark.parametrize(
    "form",
    [
        dict,
        pd.Series,
        lambda record: Row(**record),
        lambda record: pd.DataFrame([record]),
    ],
)
def test_prediction_accepts_single_record(models, form):
    record = form(
        NULL_ATTRIBUTES | {"age": 70, "zip_code": 502, "annual_income_grade": math.nan}
    )
    (row,) = predict_all_scores(record, models).collect()
    assert (row[AWARENESS], row[COVERAGE_CONFUSION]) == (0.9, 0.7)


@pytest.mark.parametrize("other", [None, "a patient", [{"age": 70}]])
def test_prediction_rejects_unsupported_input_types(models, other):
    with pytest.raises(TypeError):
        predict_score(other, AWARENESS, models[AWARENESS])


def test_misspelled_attribute_raises_instead_of_defaulting_to_null(models):
    record = {name.replace("maritial", "marital"): None for name in NULL_ATTRIBUTES}
    with pytest.raises(ValueError, match="maritial_status is missing"):
        predict_all_scores(record, models)


def test_imputation_preserves_observed_scores(matrix, models):
    original_by_name = {row["name"]: row for row in records(matrix)}
    imputed = records(impute_missing_scores(matrix, models))
    assert len(imputed) == len(original_by_name)
    for row in imputed:
        observed = original_by_name[row["name"]]
        assert row["score_source"] == (
            "predicted" if observed[ADHERENCE] is None else "observed"
        )
        assert row["observed_adherence"] == observed[ADHERENCE]
        for name in MATRIX_SCORES:
            assert row[name] is not None and observed[name] in (None, row[name])


def test_explanation_includes_scores_and_request_attributes(models):
    (row,) = explanation.explain_adherence(REQUEST, models).collect()
    assert row.explanation.split("\n") == [
        f"Adherence score: {row[ADHERENCE]}",
        "Refill reminder score: 0.5",
        f"Price sensitivity score: {row[PRICE_SENSITIVITY]}",
        "Awareness score: 0.9",
        "Coverage confusion score: 0.3",
        "This score reflects a 30-year-old Female from WV, with income grade 4,",
        "a acute condition, working as a 100% {baker} %s, Single, with 0 dependents.",
    ]


def test_contributions_are_additive_and_match_known_signal(spark, matrix, models):
    baseline = explanation.build_baseline_patient(matrix)
    assert [baseline[n] for n in ("age", "zip_code", "annual_income_grade")] == [
        "50",
        "00501",
        "1",
    ]
    requests = spark.createDataFrame([REQUEST])
    rows = records(
        explanation.compute_feature_contributions(requests, models, baseline)
    )
    contributions = {row["attribute"]: row["contribution"] for row in rows}

    first = rows[0]
    assert sum(contributions.values()) == pytest.approx(
        first["unrounded_adherence"] - first["typical_adherence"]
    )
    assert [first[ADHERENCE]] == column(
        explanation.explain_adherence(requests, models), ADHERENCE
    )
    assert contributions["zip_code"] == pytest.approx(-0.2 * (0.9 - 0.1), abs=0.005)
    assert contributions["income_grade"] == pytest.approx(
        0.2 * 0.75 - 0.2 * 0.3, abs=0.005
    )
    assert contributions["state"] == pytest.approx(0.2 * 0.1 * 0.1)
    assert contributions["occupation"] == 0
    assert {row["contribution_rank"]: row["attribute"] for row in rows}[1] == "zip_code"


def test_single_partition_requests_are_repartitioned_for_prediction(
    spark, models, monkeypatch
):
    partition_ids = set()
    original_predict = explanation.predict_behaviour

    def predict_spy(df, models):
        partition_ids.update(
            column(df.select(spark_partition_id().alias("task")), "task")
        )
        return original_predict(df, models)

    monkeypatch.setattr(explanation, "predict_behaviour", predict_spy)
    columns = {name: lit(value) for name, value in REQUEST.items()} | {
        "request_id": col("id")
    }
    requests = spark.range(40_000, numPartitions=1).withColumns(columns)
    explanation.compute_feature_contributions(requests, models, NULL_ATTRIBUTES)
    assert len(partition_ids) >= 4


def test_single_streamed_file_is_repartitioned_for_prediction(
    spark, models, store, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    landing_dir = str(tmp_path / "landing")
    null_df = frame(spark, [{}], NEW_PATIENT_SCHEMA)
    zip_df = spark.range(40_000).selectExpr(
        "id AS row_id", "int(501 + id % 3) AS zip_code"
    )
    patients = zip_df.crossJoin(null_df.drop(*zip_df.columns)).select(*null_df.columns)
    patients.coalesce(1).write.parquet(landing_dir)
    stream = file_stream(spark, landing_dir, NEW_PATIENT_SCHEMA)
    streamed.start_predictions_stream(stream, store, warehouse).awaitTermination()
    output_df = warehouse.read(streamed.PREDICTED_SCORES)
    assert len(output_df.inputFiles()) == 4
    assert_same_rows(output_df, predict_all_scores(patients, models))


def test_bin_lookup_matches_binned_feature_values(awkward, matrix, models):
    encoder = models[AWARENESS].encoder
    for df in matrix, awkward("new_patients"):
        for values, bins in encoder.encode(df).select(FEATURES_COL, BINS_COL).collect():
            pairs = zip(encoder.inputs, values, strict=True)
            assert list(bins) == [
                sum(cut <= value for cut in f.cuts) for f, value in pairs
            ]


def test_feature_importance(spark, models):
    rows = records(evaluation.feature_importance(spark, models))
    top_features = {
        row["target"]: row["feature"] for row in rows if row["importance_rank"] == 1
    }
    assert len(rows) == 44
    assert (top_features[PRICE_SENSITIVITY], top_features[AWARENESS]) == (
        "annual_income_grade",
        "zip_code",
    )
    assert sum(row["importance"] for row in rows) == pytest.approx(3)


def test_cross_validation_does_not_leak_holdout_labels(matrix):
    def predict_first_fold(df):
        predictions = evaluation.cross_validate(
            df, AWARENESS, folds=2, boosting=SMALL_BOOSTING_LEARNER
        )
        assert predictions.count() == df.count()
        return predictions.where("fold = 1").select("name", "prediction")

    corrupted_df = with_corrupted_scores(matrix, splits.fold_number(2) == 1)
    assert_same_rows(predict_first_fold(corrupted_df), predict_first_fold(matrix))


def test_backtest_does_not_leak_test_labels(matrix):
    corrupted_df = with_corrupted_scores(matrix, ~splits.is_train())
    backtest = evaluation.backtest_adherence(matrix, SMALL_BOOSTING_LEARNER)
    assert_same_rows(
        evaluation.backtest_adherence(corrupted_df, SMALL_BOOSTING_LEARNER), backtest
    )
    rows = records(backtest)
    assert len(rows) == 760
    assert all(
        (row["side"] == "train") == (row["predicted_adherence"] is None) for row in rows
    )


def test_error_curve_matches_model_with_fewer_trees(matrix):
    curve = records(
        evaluation.boosting_error_curve(
            matrix, [PRICE_SENSITIVITY], SMALL_BOOSTING_LEARNER
        )
    )
    train_df = matrix.where(splits.is_train())
    two_tree_settings = training.BoostingSettings(trees=2, depth=3)
    model = training.fit_behaviour_model(train_df, PRICE_SENSITIVITY, two_tree_settings)
    (metrics,) = records(
        evaluation.compute_holdout_metrics(matrix, PRICE_SENSITIVITY, model)
    )
    assert [row["trees"] for row in curve] == [1, 2, 3]
    assert curve[1]["test_rmse"] == pytest.approx(metrics["rmse"])
    assert [row for row in curve if row["is_best"]] == [
        min(curve, key=lambda r: r["test_rmse"])
    ]


def test_holdout_metrics_match_numpy(matrix, models):
    model = models[PRICE_SENSITIVITY]
    test_df = model.predict(matrix.where(~splits.is_train())).dropna(
        subset=PRICE_SENSITIVITY
    )
    label, prediction = np.array(
        test_df.select(PRICE_SENSITIVITY, "prediction").collect()
    ).T
    mse = np.mean((label - prediction) ** 2)
    assert records(
        evaluation.compute_holdout_metrics(matrix, PRICE_SENSITIVITY, model)
    ) == [
        pytest.approx(
            {
                "labelled_rows": 760,
                "train_rows": 760 - len(label),
                "test_rows": len(label),
                "mse": mse,
                "rmse": mse**0.5,
                "mae": np.mean(abs(label - prediction)),
                "label_variance": label.var(),
                "r2": 1 - mse / label.var(),
            }
        )
    ]


def test_undefined_metrics_are_null(matrix, models):
    model = models[REFILL_REMINDER]
    (constant_label,) = records(
        evaluation.compute_holdout_metrics(matrix, REFILL_REMINDER, model)
    )
    assert (constant_label["label_variance"], constant_label["r2"]) == (0, None)
    train_df = matrix.where(splits.is_train())
    (no_holdout,) = records(
        evaluation.compute_holdout_metrics(train_df, REFILL_REMINDER, model)
    )
    assert (
        no_holdout["test_rows"],
        no_holdout["rmse"],
        no_holdout["label_variance"],
    ) == (0, None, None)


def test_errors_by_segment(spark):
    rows = [("F", 0.2, 0.5), ("F", 0.6, 0.5), (None, 0.1, 0.1)]
    predictions = spark.createDataFrame(
        rows, "gender string, label double, prediction double"
    )
    errors = evaluation.error_by_segment(predictions, ["gender"])
    actual = {row.segment: row[2:] for row in errors.collect()}
    assert actual == {
        "F": pytest.approx((2, 0.4, 0.5, 0.2, 0.05**0.5)),
        None: (1, 0.1, 0.1, 0, 0),
    }


def test_search_stops_when_budget_is_exhausted(matrix):
    trials = search.search(matrix, select_features(matrix, ADHERENCE), ADHERENCE, 1, 0)
    assert [trial.model_id for trial in trials] == ["linear"]
    assert 0 <= trials[0].mae <= trials[0].rmse < 0.01


def test_best_model_replaces_saved_model_of_different_type(
    spark, matrix, models, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    store.save(AWARENESS, models[AWARENESS])
    candidates = {
        "stump": DecisionTreeRegressor(maxDepth=1),
        "line": LinearRegression(),
    }
    leaderboard = search.search_behaviour_models(
        matrix, store, [AWARENESS], candidates=candidates
    )
    assert [
        row[:]
        for row in leaderboard.select("model_rank", "model_id", "saved_as").collect()
    ] == [
        (1, "line", "awareness_score_predictor"),
        (2, "stump", None),
    ]
    best_model = store.load(AWARENESS)
    assert best_model.learner.uid.startswith("LinearRegression")
    assert (
        predict_score(matrix, AWARENESS, best_model).dropna(subset=AWARENESS).count()
        == 800
    )
    first, *others = evaluation.feature_importance(
        spark, {AWARENESS: best_model}
    ).collect()
    assert first.feature == "zip_code" and first.importance > 0.95
    assert sum(row.importance for row in (first, *others)) == pytest.approx(1)


@pytest.mark.parametrize("distinct", [0, 1, 4, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    points = [dict.fromkeys(BEHAVIOUR_SCORES, n / 10) for n in range(distinct)]
    matrix = frame(spark, [*points, *points[:1] * 50, {AWARENESS: 0.3}], MATRIX_SCHEMA)
    segment_ids = column(segments.patient_segments(matrix), "segment")
    assert len(segment_ids) == matrix.count() - 1
    assert set(segment_ids) == set(range(min(distinct, 5)))
