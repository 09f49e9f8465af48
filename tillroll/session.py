"""Session helpers: recommended settings and the shared work folder.

Jobs that materialise intermediate tables (lineage cuts, published results,
streaming checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. The library never invents a machine-local folder: if
the setting is missing, it raises and asks the caller to set it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the analyses rely on: ANSI semantics, zone-free timestamps read in
# UTC, and adaptive execution for runtime coalescing, broadcast conversion and
# skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a dominant customer even where that costs another shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # Streaming state (distinct pairs, log ids) can outgrow memory on large logs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings fixed when the application starts: remove checkpoint files once the
# data they back is no longer referenced, so repeated runs do not fill the
# shared folder.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_CONF, **RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the analyses rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if unset."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the "
            "cluster (for example a distributed file system path)")
    return found


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared work folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tillroll/{job}-{uuid.uuid4().hex[:12]}"
