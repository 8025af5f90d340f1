"""SparkSession defaults and helpers. Jobs also run on any user-supplied session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single insights plan generates more classes than the default codegen cache holds, and streams run it repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JVM case mapping produces the same title tokens and avoids loading ICU tables on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression multiplies the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``conf`` overrides ``SESSION_DEFAULTS``. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("reelpulse").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, defaults: Mapping[str, object]) -> SparkSession:
    """Clone the session with additional config ``defaults``. Values already set on ``spark`` take precedence."""
    session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if (
            key in defaults
            or key.startswith("spark.reelpulse.")
            or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so low-parallelism stages do not idle the cluster. Return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
