"""Session helpers: a tuned local session, the shared work folder, bounded collects.

Jobs that must persist intermediate tables (history snapshots, merged order
lines, stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is shared storage; the
library never invents a machine-local folder there.  Only a local-mode
session without the setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "opsledger",
                  extra_conf: dict | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, dynamic overwrite).

    ``checkpoint_dir`` names the shared work folder (``spark.checkpoint.dir``);
    it can only be set when the session is created.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on for correct results.

    UTC keeps naive timestamps and dates stable; dynamic partition overwrite
    makes period writes replace only the periods they cover.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode with no folder configured, a fresh temporary folder is
    created and registered as the checkpoint folder.  On a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    path = tempfile.mkdtemp(prefix="opsledger-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps need to the shared folder and read it back.

    Its inputs are then read and parsed once, plans built on it stay small, and a
    lost executor costs a reread instead of a recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, in whatever store the path names; none if it is missing."""
    if not path_exists(spark, path):
        return []
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(target)]


def write_by_date(df: DataFrame, path: str, date_col: str) -> None:
    """Write a table partitioned by date; a rerun replaces only the dates it covers.

    Rows of a date are brought together, but adaptive execution splits a busy
    date over several tasks.
    """
    (df.hint("rebalance", date_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path))


def landed_by_date(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Write a table by date as :func:`write_by_date` does and read back all dates that it holds."""
    write_by_date(df, path, date_col)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
