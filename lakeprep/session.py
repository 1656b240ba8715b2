"""Session-level helpers: where a job may write its intermediate and published data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    Read from the session: the SparkContext's checkpoint folder, else ``spark.checkpoint.dir``.
    Only a session whose executors are threads of this very process (master ``local``) gets a
    temporary folder when neither is set; on a cluster a missing setting is an error, because
    executors on other hosts could not read a folder of the driver's machine.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and every executor can reach")
        path = tempfile.mkdtemp(prefix="lakeprep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder, for one run of one job.

    The folder is created here and removed when the application ends.
    """
    path = f"{shared_dir(spark)}/lakeprep-{label}-{uuid.uuid4().hex[:12]}"
    fs, target = _file_system(spark, path)
    fs.mkdirs(target)
    fs.deleteOnExit(target)
    return path


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def files_state(spark: SparkSession, folder: str) -> int:
    """A number that changes when a file below ``folder`` is added, removed or rewritten."""
    fs, target = _file_system(spark, folder)
    files, found = fs.listFiles(target, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hash(tuple(sorted(found)))


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has written ``folder`` to the end."""
    return exists(spark, f"{folder}/_SUCCESS")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    fs, target = _file_system(spark, folder)
    fs.delete(target, True)


class WorkTable:
    """A DataFrame written as Parquet under the shared folder and read back.

    Writing cuts the lineage: a lost executor costs a read of the table, not a rerun of what made
    it. ``drop()`` removes the files as soon as nothing reads them; otherwise they go when the
    application ends.
    """

    def __init__(self, df: DataFrame, label: str):
        self._spark = df.sparkSession
        self._path = new_work_dir(self._spark, label)
        df.write.mode("overwrite").parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        remove_folder(self._spark, self._path)


def broadcast_limit_bytes(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (``-1`` disables broadcasting)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def recommended_conf(input_bytes: int | None = None, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Session settings the jobs are designed for (pass them to ``SparkSession.builder.config``).

    Adaptive execution re-plans joins and aggregations from real shuffle sizes: it coalesces
    small partitions, turns a sort-merge join into a broadcast when one side turns out small,
    and splits a skewed partition into several tasks (the joins also salt hot keys themselves).
    The initial number of shuffle partitions follows the input size (``input_bytes``, e.g. the
    size of the cart export) so that no partition has to hold more than ``partition_bytes``;
    output files are capped in rows so a published table never has giant files. Streaming
    de-duplication keeps one entry per distinct row, so its state belongs in RocksDB rather than
    on the JVM heap.
    """
    partitions = 2000 if input_bytes is None else max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.files.maxRecordsPerFile": "20000000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
