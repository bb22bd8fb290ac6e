"""Session settings and per-run working folders.

Jobs that write (stream checkpoints, CSV exports, offline topics and indexes)
need a shared folder every executor can reach. The cluster names it in
``spark.checkpoint.dir``; :func:`work_folder` reads that setting and hands out
a new, unique sub-folder per run. Only local sessions without the setting get a
private folder of their own (as in tests), because a machine-local folder is
wrong on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins at runtime, turns a
# shuffle join into a broadcast when a side turns out small and splits skewed
# partitions (one pooled account can hold a large share of all deposits).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Large streaming state (the star join keeps every lookup row) belongs in
# RocksDB rather than on the JVM heap.
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None,
    app_name: str = "ledgerflow",
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = False,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a private folder, which is then
    used as the session's checkpoint folder too, so every later job of the run
    shares it. A cluster session without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and job output"
        )
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.sparkContext.setCheckpointDir(root)
        _LOCAL_ROOTS[app_id] = root
    return _LOCAL_ROOTS[app_id]


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder path, unique to this run of ``job``, under the shared root.

    The folder is not created here; Spark creates it on first write.
    """
    return f"{shared_root(spark)}/ledgerflow/{job}-{uuid.uuid4().hex[:12]}"
