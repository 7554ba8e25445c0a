"""Tests that models beat their baselines on held-out readings without data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.comparison import assert_results_equal
from weatherstream.errors import NoModel
from weatherstream.functions.clock import utc_time, timestamp_ntz_literal
from weatherstream.functions.weather import CONDITION_CODES
from weatherstream.models import conditions, next_hour, outliers, weather_types
from weatherstream.queries import predictions
from weatherstream.queries.predictions import CUT_OFF
from weatherstream.sources.dataset import Dataset


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture
def stored(spark, data_root):
    return Dataset(spark, data_root / "sf0.01").readings()


def table(df):
    return df.toArrow().to_pandas()


def test_forecast_beats_persistence_baseline(spark, data_dir):
    pdf = table(predictions.temperature_forecast(spark, data_dir)).dropna(
        subset="actual_temp"
    )
    mae = (pdf.predicted_temp - pdf.actual_temp).abs().mean()
    assert mae <= 0.9 * (pdf.temperature_2m - pdf.actual_temp).abs().mean()


def test_nowcast_beats_best_constant_baseline(spark, data_dir):
    pdf = table(predictions.rain_nowcast(spark, data_dir)).dropna(subset="wet_next")
    labels = pdf.wet_next.astype(float)
    assert ((pdf.probability - labels) ** 2).mean() <= 0.6 * labels.var(ddof=0)


def test_condition_imputation_meets_accuracy_threshold(spark, data_dir):
    pdf = table(predictions.condition_imputation(spark, data_dir))
    labelled_pdf = pdf[pdf.condition_label != "Other"]
    assert (labelled_pdf.predicted_label == labelled_pdf.condition_label).mean() >= 0.9


def test_weather_clusters_are_compact(spark, data_dir):
    pdf = table(predictions.city_weather_clusters(spark, data_dir))
    features = pdf[list(weather_types.FEATURES)].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.cluster_no) == {0, 1, 2, 3}
    centroids = np.array(
        [
            scaled_features[pdf.cluster_no == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster_no].sum()
        <= 0.7 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize("name", next_hour.FORECASTERS)
def test_future_readings_do_not_leak_into_predictions(stored, tmp_path, name):
    as_of = timestamp_ntz_literal(CUT_OFF + timedelta(hours=6))
    model_path = str(tmp_path / "model")
    forecaster = next_hour.FORECASTERS[name]
    label_columns = ["actual_temp", "wet_next"]
    backtest_df = forecaster.backtest(stored, CUT_OFF, model_path).where(
        col("utc_time") <= as_of
    )
    point_in_time_df = forecaster.predict_from(
        stored.where(utc_time() <= as_of), CUT_OFF, model_path
    )
    assert_results_equal(
        backtest_df.drop(*label_columns), point_in_time_df.drop(*label_columns)
    )


def test_weather_code_does_not_leak_into_predictions(stored, tmp_path):
    model_path = str(tmp_path / "model")
    conditions.train(stored, CUT_OFF, model_path)
    without_code_df = conditions.predict(
        stored.withColumn("weathercode", lit(-1)), model_path
    )
    with_code_df = conditions.predict(stored, model_path)
    assert_results_equal(
        without_code_df.drop("condition_label"), with_code_df.drop("condition_label")
    )


def test_missing_model_raises_not_trained_error(spark, stored, tmp_path):
    missing_path = str(tmp_path / "mistyped")
    operations = [
        lambda: conditions.predict(stored, missing_path),
        lambda: next_hour.FORECASTERS["rain"].predict_from(
            stored, CUT_OFF, missing_path
        ),
        lambda: next_hour.FORECASTERS["temperature"].predict_from(
            stored, CUT_OFF, missing_path
        ),
        lambda: outliers.fit(stored.limit(0)).save(
            spark, outliers.MODEL.at(missing_path)
        ),
        lambda: outliers.UsualMeasures.load(spark, outliers.MODEL.at(missing_path)),
    ]
    for operation in operations:
        with pytest.raises(NoModel):
            operation()


@pytest.mark.parametrize(
    "kept_where",
    [
        {},
        {"showers": "false"},
        {"pressure_msl": "id % 2 = 0", "wind_gusts_10m": "id % 2 = 1"},
    ],
)
def test_inconsistent_in_range_values_are_flagged_as_outliers(stored, kept_where):
    for measure, condition in kept_where.items():
        stored = stored.withColumn(measure, when(expr(condition), col(measure)))
    is_holdout = col("event_time") >= timestamp_ntz_literal(CUT_OFF)
    model = outliers.fit(stored.where(~is_holdout))
    holdout_df = stored.where(is_holdout)
    # Simulate a sensor fault that would pass every range check.
    faulty_df = holdout_df.withColumn(
        "apparent_temperature", col("apparent_temperature") - 15
    )
    assert table(outliers.score(holdout_df, model)).is_outlier.mean() <= 0.03
    assert table(outliers.score(faulty_df, model)).is_outlier.mean() >= 0.9


@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (predictions.temperature_forecast, lambda pdf: np.isfinite(pdf.predicted_temp)),
        (predictions.rain_nowcast, lambda pdf: pdf.probability.between(0, 1)),
        (
            predictions.condition_imputation,
            lambda pdf: pdf.predicted_label.isin(CONDITION_CODES),
        ),
        (predictions.city_weather_clusters, lambda pdf: pdf.cluster_no.between(0, 3)),
        (
            predictions.reading_outlier_scores,
            lambda pdf: np.isfinite(pdf.outlier_score),
        ),
    ],
)
def test_predictions_are_valid_on_edge_case_data(spark, awkward_dir, query, is_sound):
    pdf = table(query(spark, str(awkward_dir)))
    assert len(pdf) > 0 and is_sound(pdf).all()
