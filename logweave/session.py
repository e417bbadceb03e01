"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "logweave") -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume.

    AQE re-plans joins and coalesces small shuffles at run time, skew-join
    splitting handles hot keys, and the session clock is UTC so that dates
    derived from timestamps do not depend on the machine.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a job that needs to cut lineage or keep stream state must have one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work root for one job run."""
    return f"{work_root(spark)}/logweave/{label}-{uuid.uuid4().hex[:12]}"


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``fresh_folder`` named for the running job, with all that the job wrote into it."""
    hpath, fs = _fs(spark, folder)
    fs.delete(hpath, True)


def _fs(spark: SparkSession, path: str):
    """A Hadoop path and its file system, so listings work on any cluster file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop's file system API."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (empty if ``path`` is missing)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a file, or None if it does not exist."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with all of its text at once; False if there is one already, which stays as it is."""
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath):
        return False
    draft, _ = _fs(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return bool(fs.rename(draft, hpath))
