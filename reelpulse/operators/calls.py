"""Quota usage and health metrics for video API calls. Response bodies are not read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.expressions import exprs
from reelpulse.functions.times import to_local_timestamp
from reelpulse.operators.ordering import with_running_total

# The API's quota cost per call, its free daily quota, and the time zone in which the quota resets.
QUOTA_UNITS_PER_CALL = {"search": 100, "video": 1, "channel": 1}
DAILY_QUOTA = 10_000
QUOTA_TIMEZONE = "America/Los_Angeles"

LATE_AFTER_SECONDS = 3600

_FAILED_CONDITION = "http_status IS DISTINCT FROM 200"


def quota_usage(calls: DataFrame, daily_quota: int = DAILY_QUOTA) -> DataFrame:
    """Compute each quota day's call counts, total and failed-call units, and the time the quota was exceeded."""
    cost_cases = " ".join(
        f"WHEN '{source}' THEN {units}"
        for source, units in QUOTA_UNITS_PER_CALL.items()
    )
    call_costs = (
        calls.select("source", "response_id", "fetched_at", "http_status")
        .distinct()
        .withColumn("price", F.expr(f"CASE source {cost_cases} END"))
    )
    quota_day = (
        to_local_timestamp("fetched_at", QUOTA_TIMEZONE).cast("date").alias("quota_day")
    )
    usage_by_timestamp = call_costs.groupBy(
        quota_day, F.expr("fetched_at AS value")
    ).agg(
        *exprs(
            *(
                f"count_if(source = '{source}') AS {source}_calls"
                for source in QUOTA_UNITS_PER_CALL
            ),
            "sum(price) AS amount",
            f"sum(IF({_FAILED_CONDITION}, price, 0)) AS failed_units",
        )
    )
    return (
        with_running_total(
            usage_by_timestamp,
            ["quota_day"],
            band="coalesce(unix_seconds(value) div 10, 0)",
        )
        .groupBy("quota_day")
        .agg(
            *exprs(
                *(
                    f"sum({source}_calls) AS {source}_calls"
                    for source in QUOTA_UNITS_PER_CALL
                ),
                "sum(amount) AS units",
                "sum(failed_units) AS failed_units",
                f"min(value) FILTER (WHERE running > {daily_quota}) AS exceeded_at",
            )
        )
    )


def compute_hourly_health(calls: DataFrame) -> DataFrame:
    """Count calls, failures, quota rejections and late responses per source and UTC fetch hour. Supports streaming."""
    delay_micros = "unix_micros(landed_at) - unix_micros(fetched_at)"
    return (
        calls.select("source", "response_id", "fetched_at", "landed_at", "http_status")
        .dropDuplicates(["source", "response_id"])
        .groupBy("source", F.window("fetched_at", "1 hour"))
        .agg(
            *exprs(
                "count(*) AS calls",
                f"count_if({_FAILED_CONDITION}) AS failed_calls",
                "count_if(http_status = 403) AS refused_calls",
                f"count_if({delay_micros} > {LATE_AFTER_SECONDS * 1_000_000}) AS late_calls",
            )
        )
        .selectExpr("source", "window.start AS hour_start", "* EXCEPT (source, window)")
    )
