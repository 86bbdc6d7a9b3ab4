"""Tables saved between the stages of one job.

Saved tables are Parquet files below the session's checkpoint folder, which on
a cluster is storage that every executor shares.  A lost executor therefore
costs no saved stage, readers can skip columns, and later plans start from
files instead of a long lineage.

Stages saved inside ``with own_stages(spark):`` belong to that job and are
deleted at its end.  Other jobs of the process keep theirs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

#: Folders made for the job at hand, if it deletes its stages.
_own: ContextVar[list[str] | None] = ContextVar("own_stages", default=None)


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.  Only a local session may lack one; it gets a new folder."""
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="rentwise-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared folder that no other job uses."""
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    own = _own.get()
    if own is not None:
        own.append(path)
    return path


def save_table(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once, keep it below the shared folder and read it from there."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(*steps: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run steps that save tables and don't need each other at the same time; their results in order.

    Short stages leave most executors idle, so the next one need not wait.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [x.result() for x in [pool.submit(copy_context().run, step) for step in steps]]


def delete_folders(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete folders that the caller made in this run."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for name in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(hadoop).delete(path, True)


@contextmanager
def own_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the stages saved inside this block, and no others, when it ends.

    Write the results that build on them inside the block.
    """
    made: list[str] = []
    token = _own.set(made)
    try:
        yield
    finally:
        _own.reset(token)
        delete_folders(spark, made)
