"""Session-level helpers: where a job may write its intermediate and output data.

Jobs never pick a machine-local folder on their own. Everything they write goes
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
``local[...]`` session without that setting gets a fresh temporary folder, so
that the same code runs unchanged in a notebook or a test.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# The folders made by ``stored`` since the innermost open ``scratch`` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the context).
    A local session without one gets a new temporary folder; a cluster session
    without one is an error, because executors could not see a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="kiln-checkpoint-")
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a unique sub-folder; report the folder actually used.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_output_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared checkpoint root for ``label``."""
    return f"{checkpoint_root(spark)}/kiln-out/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read again.

    Later steps then start from files instead of computing it again, and Spark can
    split a busy key when it joins them, which it can't do right after an aggregate.
    """
    path = new_output_path(df.sparkSession, label)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that ``stored`` writes inside this block when the block ends, also by an error.

    Gives the list of their folders, the latest last. Those taken off the list stay.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
