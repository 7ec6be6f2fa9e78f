"""Tables that are replaced as a whole while others read them.

Each version is written to a folder of its own. It counts from the moment Spark marks it as
complete, with the last file it writes. A write that stops half way therefore changes nothing
for readers, and a reader keeps the version it began with.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, table: str) -> str:
    """Write ``df`` as the new version of the folder ``table``; return the version's folder."""
    version = f"{table.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    # The marker is what makes a version count, whatever the session's default is.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(version)
    return version


def current_version(spark: SparkSession, table: str) -> str:
    """The folder of the latest complete version of ``table``."""
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/version=*/_SUCCESS")
    complete = [str(f.getPath().getParent()) for f in pattern.getFileSystem(conf).globStatus(pattern) or []]
    if not complete:
        raise FileNotFoundError(f"{table} has no complete version")
    return max(complete)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete version of ``table``, as it is when this is called."""
    return spark.read.parquet(current_version(spark, table))
