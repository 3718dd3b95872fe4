"""SparkSession creation and the configuration that the jobs depend on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_PREFERRED_SETTINGS = {
    # HotSpot does not JIT-compile methods over 8,000 bytes. A single generated method that parses
    # and encodes a visit record exceeds that limit, so Spark's split-code fallback is much faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One row may hold thousands of records, and Python workers copy each Arrow batch they receive.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Streaming queries never drop late data, so their state may exceed the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_UP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A model comparison runs several hundred small stages, many of which reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes building a plan twice as slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets avoid a TCP delayed ACK on each of the hundreds of Python tasks in a fit.
# Local mode only: a cluster's temp directory may exceed the socket path length limit.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def apply_preferred_settings(spark: SparkSession) -> SparkSession:
    """Apply the preferred settings without overriding values already set on the session."""
    for key, value in _PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    local_settings = (
        _LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    )
    merged_settings = {**_START_UP_SETTINGS, **local_settings, **(settings or {})}
    builder = SparkSession.builder.appName("cradlewatch").config(map=merged_settings)
    if master:
        builder = builder.master(master)
    return apply_preferred_settings(builder.getOrCreate())
