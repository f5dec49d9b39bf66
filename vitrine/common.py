"""Session, table and folder helpers shared by every job."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """All lake times are UTC instants; make the session read and print them so."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder the session names in ``spark.checkpoint.dir`` (read,
    never changed: Spark fixes it when the session starts).  Only when the
    session names none (a local session, as in tests) is a fresh local folder
    made and registered as the context's checkpoint folder, so that later
    calls share it.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    in_context = _context_checkpoint_dir(spark)
    base = configured or in_context
    if not base:
        base = tempfile.mkdtemp(prefix="vitrine-")
    if not in_context:
        # Reliable checkpoints need the context to know the folder too.
        _set_context_checkpoint_dir(spark, base)
    return base


def _context_checkpoint_dir(spark: SparkSession):
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the
        # folder in the session configuration only.
        return None


def _set_context_checkpoint_dir(spark: SparkSession, base: str) -> None:
    try:
        spark.sparkContext.setCheckpointDir(base)
    except Exception:
        pass


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def lake_dir(spark: SparkSession, inputs: str, zone: str) -> str:
    """The fixed folder of one zone's tables that are made from the tables under ``inputs``."""
    base = shared_dir(spark).removeprefix("file:")
    name = hashlib.sha256(os.path.normpath(inputs).encode()).hexdigest()[:12]
    return os.path.join(base, "lake", name, zone)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    A reliable checkpoint survives lost executors, unlike a local one, and
    keeps long plans short when a result feeds several later stages.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Settings for large inputs.  Adaptive execution sizes shuffle partitions
# from measured map output, splits skewed join partitions and broadcasts
# small sides only after measuring them; scans are cut into 256 MB splits.
# Streaming aggregations keep their state in RocksDB, off the JVM heap, and
# fix their shuffle partitions when a query first starts.
LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_large_input_settings(spark: SparkSession, overrides: dict | None = None) -> dict:
    """Set ``LARGE_INPUT_SETTINGS`` (plus ``overrides``) unless the cluster's startup configuration sets them.

    Settings given at startup (``spark-submit --conf`` or the session
    builder) are kept.  Returns the settings that were changed.
    """
    try:
        startup = spark.sparkContext.getConf()
        given = startup.contains
    except Exception:
        # Without a local SparkContext the startup settings are not visible;
        # only the explicit overrides are applied.
        wanted = dict(overrides or {})
        given = None
    else:
        wanted = {**LARGE_INPUT_SETTINGS, **(overrides or {})}
    changed = {}
    for key, value in wanted.items():
        if given is not None and given(key) and key not in (overrides or {}):
            continue
        try:
            spark.conf.set(key, value)
        except Exception:
            # Some settings are fixed once the session starts; leave them.
            continue
        changed[key] = value
    return changed
