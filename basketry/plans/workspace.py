"""Where jobs keep the tables, checkpoints and models they write.

Everything a job writes lives under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that
survives the loss of any executor. The folder is read from the session; only
a local-mode session without one gets a fresh scratch folder, so tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set up for local sessions if missing."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-checkpoints-"))
    return sc.getCheckpointDir()


def lasting_root(spark: SparkSession) -> str:
    """Where later sessions find models and stored results: the configured checkpoint folder itself.

    Spark keeps each session's checkpoints in a new folder below it. A session without a configured folder keeps
    everything in its own.
    """
    root = checkpoint_root(spark)
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or root


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system of Spark's."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished tables directly below ``path``, which may be missing, on any file system of Spark's."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return []
    below = [status.getPath() for status in files.listStatus(where) if status.isDirectory()]
    done = spark._jvm.org.apache.hadoop.fs.Path
    return [p.getName() for p in below if files.exists(done(p, "_SUCCESS"))]


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a glob ``pattern`` and hold a table that Spark finished writing, in order of their names."""
    success = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = success.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(success)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def use_utc(spark: SparkSession) -> None:
    """Jobs read and report every time in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/basketry/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _snapshot_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table: str) -> str:
    """Add ``df`` as a new snapshot of the table at ``table``; return the snapshot id.

    Snapshots are ``snapshot=<id>`` folders whose ids sort by time. A new
    snapshot replaces the previous one for readers of
    :func:`read_latest_snapshot`; earlier snapshots are left in place.
    """
    snapshot = _snapshot_id()
    df.write.parquet(f"{table.rstrip('/')}/snapshot={snapshot}")
    return snapshot


def read_snapshot(spark: SparkSession, table: str, snapshot: str) -> DataFrame:
    """One snapshot of a table, by the id that :func:`write_snapshot` returned; other runs don't change it."""
    return spark.read.parquet(f"{table.rstrip('/')}/snapshot={snapshot}")


def read_latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The most recent snapshot of a table written with :func:`write_snapshot`.

    Snapshots are found by listing their folders, so an empty one counts too.
    """
    ids = [name for name in folders(spark, table) if name.startswith("snapshot=")]
    if not ids:
        raise FileNotFoundError(f"no snapshot under {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/{max(ids)}")
