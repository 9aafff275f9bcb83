"""SparkSession configuration tuned for the jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The report generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above 2,000 partitions Spark otherwise averages shuffle block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per account and category, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def session_builder(job_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and partitions are left to the deployment."""
    return SparkSession.builder.appName(f"salesfolio {job_name}").config(
        map=RECOMMENDED_SETTINGS
    )


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Return a new session with the configuration of ``spark`` plus ``overrides``, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - session.conf.getAll.items()),
        *overrides.items(),
    ]:
        session.conf.set(key, value)
    return session
