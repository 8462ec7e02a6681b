"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to machine-local temporary
folders.  The setting is read from the session, never invented here.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import re
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; also set as the RDD checkpoint dir."""
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables below the shared folder."""
    return os.path.join(shared_dir(spark), "sitelens", *parts)


def data_key(data_dir: str) -> str:
    """Short stable name for an input folder, so tables fed from different
    folders never merge into each other."""
    is_uri = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", data_dir)
    name = data_dir.rstrip("/") if is_uri else os.path.abspath(data_dir)
    return hashlib.sha1(name.encode()).hexdigest()[:12]


def run_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new folder for one run of a job, named by its time in UTC.

    No run touches the tables of another, so earlier results stay readable.
    """
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return output_dir(spark, job, data_key(data_dir), f"run={started}-{uuid.uuid4().hex[:8]}")


def written_table(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write a job's table, one folder per value of the ``by`` columns, and read it back."""
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def temporary_table(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet below the shared folder and read it back.

    The result survives executor loss, its lineage is cut and later reads are
    columnar.  The folder is new, and goes when this process ends.
    """
    spark = df.sparkSession
    path = output_dir(spark, "reuse", uuid.uuid4().hex)
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    atexit.register(_drop, store, jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def _drop(store, jvm_path) -> None:
    try:
        store.delete(jvm_path, True)
    except (Py4JError, OSError):
        pass  # the JVM is gone already; the folder stays for the owner of the shared storage
