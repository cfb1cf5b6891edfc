"""What the corpus operators share: reading a table, and stored intermediate results."""

from __future__ import annotations

import ctypes
import posixpath
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own under the shared checkpoint folder, for a table that this run writes."""
    return posixpath.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    This cuts lineage as ``checkpoint()`` does, but the columns are compressed and
    later passes read only those they need.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Most rows of long keys that may be broadcast; a larger side goes through a shuffle join.
BROADCAST_KEYS = 2_000_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """``keys``, marked for broadcast if its counted rows stay under the limit."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, which gives unused memory back to the system at the end.

    A Python worker outlives its task; what it keeps would add up beside the next stages' memory.
    """

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return run
