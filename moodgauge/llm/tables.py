"""Reading document tables, and intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.session import scratch_folder
from moodgauge.sources.tables import read_table


#: Tasks that the rows of one key are dealt to in :func:`with_values`.
SPREAD = 32
_written: list[list[str]] = []


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def doc_texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (NULL reads as empty) and the named columns; all others are pruned from the scan."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def stored(df: DataFrame, purpose: str, *folders: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    This cuts the lineage: a task lost later re-reads the files.  The files stay until the
    owner of the checkpoint folder clears it, as the returned frame is read lazily, or until :func:`temporary_tables` ends.  Each value of the
    columns ``folders`` gets a folder of its own, so that a filter on them reads nothing else.
    """
    path = scratch_folder(df.sparkSession, purpose)
    if _written:
        _written[-1].append(path)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; once each is done with, the memory that Arrow has freed goes back to the system.

    Otherwise a Python worker keeps it for as long as it lives, through all later stages.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that :func:`stored` writes within; what was made from them must be written before the end."""
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def with_values(rows: DataFrame, values: DataFrame, key: str, turn: Column) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has a row per ``key``, or NULLs.

    One key may have a large share of all rows, so they are dealt over several tasks by ``turn``, any hash.
    """
    copies = values.withColumn("_lot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return rows.withColumn("_lot", F.pmod(turn, F.lit(SPREAD))).join(copies, [key, "_lot"], "left").drop("_lot")
