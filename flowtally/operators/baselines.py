"""Fit traffic baselines for monitors and clients, and score later traffic against them.

Each model is fitted on the UTC days before ``cutoff`` and applied from ``cutoff`` onward. Fitting and scoring share
one scan of the log: the model is a window aggregation over the hourly or daily totals of its monitor or client.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.delivery import delivery_aggs_from_partials, total
from flowtally.functions.times import HOUR, is_weekend, utc_day, window_start
from flowtally.operators.discovery import compute_client_totals
from flowtally.schemas import CLIENT_COLUMNS

MIN_ACTIVE_DAYS = 7
# A client with no messages for this many days before the cutoff is assumed to remain inactive.
INACTIVE_AFTER_DAYS = 3

MIN_REPORTS = 10
MIN_DEVIATION = 0.1
ANOMALY_THRESHOLD = 3


def compute_ratio_attainment(hourly_delivery: DataFrame, cutoff: date) -> DataFrame:
    """Compare daily delivery with each monitor's baseline actual-to-expected ratio, for jobs that filter or fan out.

    ``ratio`` is the least-squares slope through the origin, fitted on ``hourly_delivery``.
    """
    expected = F.col("expected").cast("double")
    is_training = F.col("day") < cutoff
    daily_totals = hourly_delivery.groupBy(
        "monitor", utc_day("window_start").alias("day")
    ).agg(
        F.sum(expected * F.col("actual")).alias("products"),
        F.sum(expected * expected).alias("squares"),
        *delivery_aggs_from_partials(),
    )
    sum_products, sum_squares = (
        F.sum(F.when(is_training, F.col(name))).over(Window.partitionBy("monitor"))
        for name in ("products", "squares")
    )
    with_ratio = daily_totals.withColumn(
        "ratio", F.try_divide(sum_products, sum_squares)
    )
    predicted = F.col("ratio") * F.col("expected")
    return with_ratio.filter(~is_training & F.col("ratio").isNotNull()).select(
        "monitor",
        "day",
        "ratio",
        "expected",
        "actual",
        predicted.alias("predicted"),
        F.try_divide("actual", predicted).alias("attainment"),
    )


def forecast(log: DataFrame, cutoff: date, days_ahead: int = 3) -> DataFrame:
    """Return daily forecast and actual ``messages`` from ``cutoff`` onward for each client with enough history.

    The forecast is the log-scale median over the client's active days of the same type (weekday or weekend). This
    makes it robust to spikes, outages and the days before the client first appeared.
    """
    day, messages = F.col("day"), F.col("messages")
    was_active = (day < cutoff) & (messages > 0)

    def forecast_day(target: date) -> Column:
        log_median = F.median(
            F.when(
                was_active & (is_weekend(day) == is_weekend(F.lit(target))),
                F.log1p(messages),
            )
        )
        return F.struct(
            F.lit(target).alias("day"),
            total(messages, day == target).alias("messages"),
            F.expm1(log_median).alias("usual"),
        )

    clients = (
        compute_client_totals(log, day=utc_day("ts"))
        .groupBy(*CLIENT_COLUMNS)
        .agg(
            F.count_if(was_active).alias("active_days"),
            F.bool_or(
                was_active & (day >= cutoff - timedelta(days=INACTIVE_AFTER_DAYS))
            ).alias("is_alive"),
            F.array(
                *(
                    forecast_day(cutoff + timedelta(days=offset))
                    for offset in range(days_ahead)
                )
            ).alias("outlooks"),
        )
    )
    forecasts = clients.filter(F.col("active_days") >= MIN_ACTIVE_DAYS).select(
        *CLIENT_COLUMNS, "is_alive", F.inline("outlooks")
    )
    predicted = F.coalesce(F.when(F.col("is_alive"), F.col("usual")), F.lit(0.0))
    return forecasts.select(
        *CLIENT_COLUMNS, "day", "messages", predicted.alias("forecast")
    )


def score_anomalies(log: DataFrame, cutoff: date) -> DataFrame:
    """Compute hourly z-scores of each client's report sizes against its baseline.

    Sizes are compared on a log scale, with separate models for weekdays and weekends.
    """
    log_size = F.ln("msg_count")
    records = F.col("records")
    reports = (
        log.filter(F.col("msg_count") > 0)
        .select("record_id", *CLIENT_COLUMNS, "ts", "msg_count")
        .distinct()
    )
    hourly_stats = reports.groupBy(
        *CLIENT_COLUMNS, window_start("ts", HOUR).alias("window_start")
    ).agg(
        F.count("*").alias("records"),
        F.avg(log_size).alias("size"),
        F.var_pop(log_size).alias("spread"),
    )
    day = utc_day("window_start")

    def sum_over_training(per_report: Column) -> Column:
        return F.sum(F.when(day < cutoff, records * per_report)).over(
            Window.partitionBy(*CLIENT_COLUMNS, "is_weekend")
        )

    with_baseline = hourly_stats.withColumn("is_weekend", is_weekend(day)).withColumns(
        {
            "trained_on": sum_over_training(F.lit(1)),
            "usual": sum_over_training(F.col("size")) / sum_over_training(F.lit(1)),
        }
    )
    residual = F.col("size") - F.col("usual")
    stddev = F.sqrt(
        F.try_divide(
            sum_over_training(F.col("spread") + residual * residual),
            F.col("trained_on") - 1,
        )
    )
    scored = with_baseline.withColumn(
        "score", residual / F.greatest(stddev, F.lit(MIN_DEVIATION))
    )

    score = F.col("score")
    verdict = (
        F.when(score > ANOMALY_THRESHOLD, "surge")
        .when(score < -ANOMALY_THRESHOLD, "slump")
        .otherwise("normal")
    )
    return scored.filter((day >= cutoff) & (F.col("trained_on") >= MIN_REPORTS)).select(
        *CLIENT_COLUMNS, "window_start", "records", "score", verdict.alias("verdict")
    )
