"""Reports produced by machine learning models trained on the dataset."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions.clock import as_utc
from cellmeter.models.anomalies import compute_anomaly_scores
from cellmeter.models.antenna_risk import predict_error_risk
from cellmeter.models.forecast import forecast_day
from cellmeter.models.quota_risk import predict_quota_risk
from cellmeter.models.segments import cluster_devices_by_usage
from cellmeter.sources.dataset import Dataset


def predict_quota_exceeded(
    spark: SparkSession, data_dir: str, start: str = "2022-12-07"
) -> DataFrame:
    """Predict the probability that each account exceeds its hourly quota, from `start` onwards.

    Predicts 15 minutes into each hour, leaving time to warn the customer before the overage.
    """
    dataset = Dataset(spark, data_dir)
    return predict_quota_risk(dataset.events(), dataset.users(), as_utc(start))


def predict_antenna_errors(
    spark: SparkSession,
    data_dir: str,
    start: str = "2022-12-08T18:00Z",
    end: str = "2022-12-08T21:00Z",
) -> DataFrame:
    """Predict next-hour antenna failure probability for error-free hours from `start` to `end`.

    Ranks the antennas for preventive maintenance.
    """
    dataset = Dataset(spark, data_dir)
    return predict_error_risk(
        dataset.readings(), dataset.antennas(), as_utc(start), as_utc(end)
    )


def forecast_app_traffic(
    spark: SparkSession, data_dir: str, day: str = "2022-12-07"
) -> DataFrame:
    """Forecast each app's hourly bytes on `day` from the previous week, alongside actual values.

    Provides a baseline for capacity planning and for detecting anomalous days.
    """
    return forecast_day(Dataset(spark, data_dir).events(), as_utc(day))


def device_usage_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster devices into segments by app usage mix, as a basis for quota plans."""
    return cluster_devices_by_usage(Dataset(spark, data_dir).events(), segments)


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per device and day, and identify the anomalous feature.

    The highest scores should be investigated first for fraud or malware.
    """
    return compute_anomaly_scores(Dataset(spark, data_dir).events())
