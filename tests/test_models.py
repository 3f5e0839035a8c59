"""Test models for accuracy on held-out data and for target leakage."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.models.anomalies import compute_anomaly_scores
from cellmeter.models.antenna_risk import predict_error_risk
from cellmeter.models.forecast import forecast_day
from cellmeter.models.quota_risk import predict_quota_risk
from cellmeter.models.segments import cluster_devices_by_usage
from cellmeter.plans import predictions
from cellmeter.plans.common_sql import ARCHIVED_CTE, EVENT_USER_JOIN_CTE, STATUSES_CTE
from cellmeter.schemas import EVENT_SCHEMA
from cellmeter.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    query_duckdb,
    collect_sorted_rows,
)


def compute_roc_auc(scored_df):
    scored_pdf = scored_df.select("actual", "probability").toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    num_positive = scored_pdf.actual.sum()
    num_negative = (~scored_pdf.actual).sum()
    assert min(num_positive, num_negative) >= 100
    return (
        scored_pdf.probability.rank()[scored_pdf.actual].mean() - (num_positive + 1) / 2
    ) / num_negative


def overwrite_column_since(df, start_time, column, value):
    replacement = F.when(F.col("timestamp") >= start_time, value).otherwise(
        F.col(column)
    )
    return df.withColumn(column, replacement)


def assert_only_labels_differ(left_df, right_df):
    assert collect_sorted_rows(left_df.select("actual")) != collect_sorted_rows(
        right_df.select("actual")
    )
    assert_same_rows(left_df.drop("actual"), right_df.drop("actual"))


def test_quota_risk_meets_min_auc_on_held_out_hours(spark, large_dir):
    assert compute_roc_auc(predictions.predict_quota_exceeded(spark, large_dir)) >= 0.72


def test_quota_risk_scores_each_account_hour_still_within_quota(spark, awkward_dir):
    expected_sql = f"""WITH {EVENT_USER_JOIN_CTE}
    SELECT email, quota, hour_start, (sum(bytes) FILTER (minute(timestamp) < 15))::BIGINT AS early,
        sum(bytes) > quota
    FROM paired WHERE quota > 0 AND hour_start >= DATE '2022-12-07'
    GROUP BY email, quota, hour_start HAVING early <= quota"""
    scored_df = predictions.predict_quota_exceeded(spark, awkward_dir)
    valid_df = scored_df.where(F.col("probability").between(0, 1)).drop("probability")
    assert_same_rows(valid_df, query_duckdb(awkward_dir, expected_sql))


def test_quota_risk_ignores_events_after_feature_window(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)

    def predict_last_hour(events_df):
        scored_df = predict_quota_risk(events_df, dataset.users(), at("00:00", -1))
        return scored_df.where(F.col("timestamp") == at("14:00"))

    perturbed_df = overwrite_column_since(dataset.events(), at("14:15"), "bytes", 10**9)
    assert_only_labels_differ(
        predict_last_hour(dataset.events()), predict_last_hour(perturbed_df)
    )


def test_antenna_risk_meets_min_auc_on_held_out_hours(spark, large_dir):
    assert compute_roc_auc(predictions.predict_antenna_errors(spark, large_dir)) >= 0.6


def test_antenna_risk_scores_each_error_free_hour(spark, awkward_dir):
    expected_sql = f"""WITH {STATUSES_CTE},
    hours AS (
        SELECT id, date_trunc('hour', timestamp) AS date, bool_or(value = 2) AS failed
        FROM statuses GROUP BY ALL
    )
    SELECT id, date, (id, date + INTERVAL 1 HOUR) IN (SELECT (id, date) FROM hours WHERE failed)
    FROM hours WHERE NOT failed AND hour(date) BETWEEN 18 AND 20"""
    scored_df = predictions.predict_antenna_errors(spark, awkward_dir)
    valid_df = scored_df.where(F.col("probability").between(0, 1)).drop("probability")
    assert_same_rows(valid_df, query_duckdb(awkward_dir, expected_sql))


def test_antenna_risk_ignores_future_readings(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)

    def predict_risk(readings_df):
        return predict_error_risk(
            readings_df, dataset.antennas(), at("18:00"), at("19:00")
        )

    perturbed_df = overwrite_column_since(dataset.readings(), at("19:00"), "value", 2)
    assert_only_labels_differ(
        predict_risk(dataset.readings()), predict_risk(perturbed_df)
    )


def test_forecast_outperforms_previous_day_baseline(spark, sample_dir):
    hourly_sql = f"""WITH {ARCHIVED_CTE}
    SELECT app, date_trunc('hour', timestamp), sum(bytes)::BIGINT
    FROM archived WHERE bytes > 0 AND app NOTNULL AND timestamp NOTNULL GROUP BY ALL"""
    hourly_totals = {
        row[:2]: row[2]
        for row in collect_sorted_rows(query_duckdb(sample_dir, hourly_sql))
    }
    apps = {
        app for app, hour in hourly_totals if at("00:00", -8) <= hour < at("00:00", -1)
    }
    app_hours = sorted(
        (app, at(f"{hour:02}:00", -1)) for app in apps for hour in range(24)
    )
    result = collect_sorted_rows(predictions.forecast_app_traffic(spark, sample_dir))
    assert [row[:3] for row in result] == [
        (*key, hourly_totals.get(key, 0)) for key in app_hours
    ]

    def compute_absolute_log_error(predicted):
        return np.abs(np.log1p(predicted) - np.log1p([row[2] for row in result])).sum()

    baseline = [
        hourly_totals.get((app, hour - timedelta(days=1)), 0) for app, hour in app_hours
    ]
    assert compute_absolute_log_error(
        [row[3] for row in result]
    ) <= 0.95 * compute_absolute_log_error(baseline)


def test_forecast_ignores_target_day_events(spark, awkward_dir):
    events_df = Dataset(spark, awkward_dir).events()
    day = at("00:00")
    perturbed_df = overwrite_column_since(events_df, day, "bytes", 10**9)
    assert_only_labels_differ(
        forecast_day(events_df, day, 1), forecast_day(perturbed_df, day, 1)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_devices_are_assigned_to_nearest_centroid(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    events_pdf = query_duckdb(
        data_dir, "SELECT id, app FROM traffic_archive"
    ).to_pandas()
    counts = events_pdf.value_counts().unstack(fill_value=0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        predictions.device_usage_segments(spark, data_dir).toPandas().set_index("id")
    )
    assert sorted(result.events.items()) == sorted(counts.sum(axis=1).items())

    result = result.loc[profiles.index]
    centroids = profiles.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-6)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (assigned_distances**2).sum() <= 0.95 * (
        (profiles - profiles.mean()).values ** 2
    ).sum()


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_segment_count_matches_distinct_profile_count(spark, profiles):
    apps = ["app0"] * 200 + [f"app{n}" for n in range(profiles)]
    events_df = create_df(
        spark,
        [(None, f"d{n}", None, None, app) for n, app in enumerate(apps)],
        EVENT_SCHEMA,
    )
    segment_stats = (
        cluster_devices_by_usage(events_df)
        .agg(F.count_distinct("segment"), F.max("distance"))
        .first()
    )
    assert tuple(segment_stats) == (profiles, 0)


def test_rare_apps_separate_segments_with_high_app_cardinality(spark):
    device_apps = [
        (f"wide{device}", f"common{app}") for device in range(20) for app in range(300)
    ]
    device_apps += [
        (f"fan{app}-{device}", f"rare{app}") for app in range(4) for device in range(5)
    ]
    events_df = create_df(
        spark,
        [(None, device_id, None, None, app) for device_id, app in device_apps],
        EVENT_SCHEMA,
    )
    segment_stats = (
        cluster_devices_by_usage(events_df)
        .agg(F.count_distinct("segment"), F.max("distance"))
        .first()
    )
    assert tuple(segment_stats) == (5, pytest.approx(0, abs=1e-6))


def test_injected_anomalies_get_highest_scores_and_correct_reasons(spark):
    rng = random.Random(8)
    anomalies = {
        0: ("many_bytes", {"size": 10**7}),
        1: ("unusual_apps", {"app": "never-seen"}),
        2: ("unusual_hours", {"hour": 3}),
        3: ("unusual_antennas", {"antenna": "far-away"}),
    }

    def generate_event(device, day, size=None, app=None, hour=None, antenna=None):
        time = at(f"{hour or rng.randint(17, 20):02}:00", day)
        default_app = rng.choice(["web", "mail", f"game{device % 3}"])
        antenna_id = antenna or f"a{device % 5 + rng.randrange(2)}"
        return (
            time,
            f"d{device}",
            antenna_id,
            size or rng.randint(500, 1500),
            app or default_app,
        )

    events = [
        generate_event(
            device,
            day,
            **(anomalies[device][1] if day == 5 and device in anomalies else {}),
        )
        for device in range(60)
        for day in range(7)
        for _ in range(rng.randint(15, 25))
    ]
    top_scores_df = (
        compute_anomaly_scores(create_df(spark, events, EVENT_SCHEMA))
        .orderBy(F.desc("score"))
        .limit(len(anomalies))
    )
    day = at("00:00", 5).date()
    expected = [
        (f"d{device}", day, reason) for device, (reason, _) in anomalies.items()
    ]
    assert_same_rows(top_scores_df.select("id", "day", "reason"), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_every_device_day_has_finite_score_on_edge_case_data(spark, awkward_dir):
    expected_sql = f"""WITH {ARCHIVED_CTE}
    SELECT id, timestamp::DATE, count(*), sum(bytes)::BIGINT
    FROM archived WHERE id NOTNULL AND timestamp NOTNULL GROUP BY ALL"""
    scored_df = predictions.device_anomaly_scores(spark, awkward_dir)
    valid_df = scored_df.where(F.col("score").between(0, 1000)).drop("score", "reason")
    assert_same_rows(valid_df, query_duckdb(awkward_dir, expected_sql))
