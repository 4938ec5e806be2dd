"""Building a Spark session with the settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock timestamps, adaptive execution (runtime
# broadcast of small sides, skew-join splitting, partition coalescing) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen ids, per-job activity) lives off-heap and spills to disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "orbitledger",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the campaign jobs.

    ``master`` is left to the launcher when ``None``; ``conf`` entries override the defaults,
    so a cluster deployment can set ``spark.checkpoint.dir`` to its shared folder here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
