"""Queries that model historical traffic: baselines, forecasts, anomaly detection and client clustering."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import baselines, definitions, delivery, rhythms
from flowtally.queries.presets import TRAINING_CUTOFF
from flowtally.sources.inputs import Inputs


def delivery_ratio_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily delivery with each monitor's learned ratio, to account for jobs that filter or fan out."""
    inputs = Inputs(spark, data_dir)
    return baselines.compute_ratio_attainment(
        delivery.hourly(inputs.log, inputs.selections), TRAINING_CUTOFF
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three days of traffic per client, giving an expected volume even where no source reports one."""
    return baselines.forecast(Inputs(spark, data_dir).log, TRAINING_CUTOFF)


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes and drops per client, which reconciliation misses when they affect both source and sink."""
    return baselines.score_anomalies(Inputs(spark, data_dir).log, TRAINING_CUTOFF)


def client_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five groups by daily traffic profile, so inactivity alerts can allow for off-peak hours."""
    return rhythms.cluster_profiles(
        rhythms.build_daily_profiles(Inputs(spark, data_dir).log)
    )
