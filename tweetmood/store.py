"""Where the jobs keep what they write: models, quarantine, documents, progress.

The location is read from the session: ``spark.tweetmood.workDir`` when set,
otherwise the shared folder named by ``spark.checkpoint.dir``.  Only a
local-mode session with neither setting gets a fresh temporary folder; a
cluster session without one is an error, since a machine-local folder would
not be visible to executors or survive their loss.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "spark.tweetmood.workDir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def work_dir(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    root = _conf(spark, WORK_DIR_KEY) or _conf(spark, "spark.checkpoint.dir")
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or spark.tweetmood.workDir) to a shared folder")
        root = tempfile.mkdtemp(prefix="tweetmood-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
        spark.conf.set(WORK_DIR_KEY, root)
    return root.rstrip("/") + "/tweetmood"


def fingerprint(*parts: object) -> str:
    """Short stable digest of JSON-serialisable parts, used to key stored results."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:20]


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file on the path's file system; it gets its name once it is complete."""
    jvm = spark.sparkContext._jvm
    target, partial = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.partial")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(partial, False)
    try:
        out.write(content)
    finally:
        out.close()
    if not fs.rename(partial, target):
        raise OSError(f"cannot rename {path}.partial")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder of the work folder and read them back, which cuts their lineage."""
    path = f"{work_dir(df.sparkSession)}/{name}/{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(rejected: DataFrame, name: str, run: str | None = None) -> DataFrame:
    """Write rejected rows, with their reasons, to a new quarantine table; return it."""
    spark = rejected.sparkSession
    path = f"{work_dir(spark)}/quarantine/run={run or run_id()}/{name}"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)
