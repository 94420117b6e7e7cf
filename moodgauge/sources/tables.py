"""Access to the survey tables stored as Parquet, one file or folder per table.

Every query takes the folder holding the tables; nothing here names a
particular data set.  Reads are lazy: Catalyst prunes the columns and pushes
filters into the Parquet scan of whatever a query finally uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

RESPONSES = "responses"
EXPORT_LINES = "export_lines"
SURVEY_FILE_LINES = "survey_file_lines"
RESPONSE_CHANGES = "response_changes"
COLLECTORS = "collectors"
INSTRUMENT_ITEMS = "instrument_items"
SEVERITY_BANDS = "severity_bands"
CODEBOOK_ENTRIES = "codebook_entries"


def path_status(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or None, in whatever store Spark reads ``path`` from."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return "folder" if fs.getFileStatus(hpath).isDirectory() else "file"


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: the folder ``name`` if there is one and no ``name.parquet``."""
    named, plain = f"{folder.rstrip('/')}/{name}.parquet", f"{folder.rstrip('/')}/{name}"
    return plain if not path_status(spark, named) and path_status(spark, plain) else named


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, folder, name))


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw submissions, re-deliveries included (copies share a ``response_id``)."""
    return read_table(spark, folder, RESPONSES)


def collectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COLLECTORS)


def response_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RESPONSE_CHANGES)


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT_LINES)


def read_responses(spark: SparkSession, path: str, sep: str = "\t", schema=None,
                   sampling_ratio: float = 1.0, multiline: bool = False) -> DataFrame:
    """Submissions from delimited text files with a header line; tab-separated by default.

    Exports from the survey site are tab-separated even when named ``.csv``.
    ``schema`` (a DDL string or ``StructType``) names the columns to read; they are found by
    the header's names, in any order and case, and others are left out.  It is the choice at scale: without it Spark infers types with an extra pass over
    ``sampling_ratio`` of the lines.  Empty fields read as NULL; blanks around
    values are kept.  ``multiline`` allows quoted fields that span lines, at
    the cost of reading each file in one task, so leave it off for files that
    have none.
    """
    reader = (
        spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
        .option("multiLine", multiline)
    )
    if schema is None:
        return reader.option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path)
    wanted = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    types = {f.name.lower(): f for f in wanted}
    header = reader.csv(path).columns
    found = StructType([types.get(c.strip().lower(), StructField(c, StringType())) for c in header])
    return reader.schema(found).csv(path).select(*wanted.names)
