"""SparkSession factory with defaults tuned for Orthant jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and nested passes repeat the same plans, so a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With a byte limit, Spark recomputes the Arrow batch size after every row, which makes
    # transferring narrow rows about four times slower. The maximum value disables that check.
    ARROW_BATCH_BYTES: str(2**31 - 1),
}
_LOCAL_MODE_DEFAULTS = {
    # Over TCP, every Python task waits about 40 ms for a delayed ACK.
    "spark.python.unix.domain.socket.enabled": "true",
    # Listing local directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def build_session(
    app_name: str = "orthant",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it.

    Operators work in any session; these defaults only improve performance. For very large rows,
    such as whole documents, set ``ARROW_BATCH_BYTES`` in ``config``.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULTS)
    if master is not None:
        builder = builder.master(master)
        if is_local_mode(master):
            builder = builder.config(map=_LOCAL_MODE_DEFAULTS)
    return builder.config(map=dict(config or {})).getOrCreate()


def is_local_mode(master: str) -> bool:
    """Return whether the master URL selects single-process local mode, such as ``local[8]``."""
    return master.partition("[")[0] == "local"
