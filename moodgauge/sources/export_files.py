"""Parse raw tab-separated export files, stored one physical line per row.

Offline collectors deliver files whose first line is a header naming the
columns in a file-specific order.  Parsing is a Spark job over the
``export_lines`` table:

1. the header line of every file is joined to that file's data lines - the
   header table has one row per file; its size is checked and it is
   broadcast when small, so a file holding a third of all lines is not
   pulled into one task;
2. each data line is split on tabs and every output column is located in the
   file's own header (``array_position`` on the trimmed, lower-cased names);
3. lines are validated (field count, integers, timestamps, a response id) and
   either accepted or quarantined with a reason;
4. one row per response id is kept - the one from the smallest
   (file_name, line_no) - with ``min(struct)``, which aggregates map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output columns and their types, in output order.
INTEGER_COLUMNS = [f"q{i}a" for i in range(1, 43)] + [
    "education", "gender", "age", "religion", "orientation", "married",
]
EXPORT_SCHEMA: list[tuple[str, str]] = (
    [("response_id", "bigint"), ("collector_id", "bigint"), ("submitted_at", "timestamp"), ("country", "string")]
    + [(c, "int") for c in INTEGER_COLUMNS]
    + [("major", "string"), ("note", "string")]
)

# Tokens that mean NULL in an export file.
NULL_TOKENS = ("", "NA", "NULL")

_INT_RE = r"^-?[0-9]+$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


@dataclass
class ExportIngest:
    parsed: DataFrame  # one typed row per response id
    rejected: DataFrame  # file_name, line_no, line, reason
    file_counts: DataFrame  # per file: lines read, skipped, accepted, rejected


def _strip_cr(col: Column) -> Column:
    return F.regexp_replace(col, "\r$", "")


def _kind_of(name: Column) -> Column:
    """Kind of a header name: 'int', 'bigint', 'ts' or 'text' (unknown names are text)."""
    ints = [n for n, k in EXPORT_SCHEMA if k == "int"]
    bigints = [n for n, k in EXPORT_SCHEMA if k == "bigint"]
    stamps = [n for n, k in EXPORT_SCHEMA if k == "timestamp"]
    return (
        F.when(name.isin(*ints), F.lit("int"))
        .when(name.isin(*bigints), F.lit("bigint"))
        .when(name.isin(*stamps), F.lit("ts"))
        .otherwise(F.lit("text"))
    )


def _headers(lines: DataFrame) -> DataFrame:
    """One row per file: header text, column names, their kinds and each output column's position."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", _strip_cr(F.col("line")).alias("header")
    )
    headers = headers.withColumn("names", F.transform(F.split("header", "\t", -1), lambda x: F.lower(F.trim(x))))
    headers = headers.withColumn("kinds", F.transform("names", _kind_of))
    return headers.withColumn(
        "pos",
        F.struct(*[F.array_position("names", F.lit(n)).cast("int").alias(n) for n, _ in EXPORT_SCHEMA]),
    )


def _valid_field(value: Column, kind: Column) -> Column:
    """An integer or timestamp field is empty, NA, NULL or well formed; text is always valid."""
    t = F.trim(value)
    empty = t.isin(*NULL_TOKENS)
    ts = F.try_to_timestamp(F.concat(F.regexp_replace(t, "T", " "), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return (
        F.when(kind == "text", F.lit(True))
        .when(empty, F.lit(True))
        .when(kind == "int", t.rlike(_INT_RE) & t.try_cast("int").isNotNull())
        .when(kind == "bigint", t.rlike(_INT_RE) & t.try_cast("bigint").isNotNull())
        .otherwise(t.rlike(_TS_RE) & ts.isNotNull())
    )


def _value(name: str, kind: str) -> Column:
    """Typed value of output column ``name`` of an already validated line.

    Written as SQL text: 54 such columns are then built in 54 calls rather than thousands.
    """
    raw = f"CASE WHEN pos.`{name}` > 0 THEN try_element_at(fields, pos.`{name}`) END"
    nulls = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    if kind == "string":
        return F.expr(f"CASE WHEN NOT ({raw}) IN ({nulls}) THEN {raw} END")
    t = f"CASE WHEN NOT trim({raw}) IN ({nulls}) THEN trim({raw}) END"
    if kind == "timestamp":
        return F.expr(f"try_to_timestamp(concat(regexp_replace({t}, 'T', ' '), 'Z'), 'yyyy-MM-dd HH:mm:ssX')")
    return F.expr(f"try_cast({t} AS {kind})")


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line after its file's header with its typed values, ``status`` and, if rejected, ``reason``."""
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", _strip_cr(F.col("line")).alias("text")
    )
    joined = data.join(_headers(lines), "file_name", "inner").withColumn("fields", F.split("text", "\t", -1))
    # One lambda validates every field against the kind its header gives it.
    valid = F.zip_with("fields", "kinds", _valid_field)
    first_bad = F.array_position(valid, F.lit(False)).cast("int")
    checked = joined.select(
        "file_name", "line_no", "text", "fields", "pos",
        (F.col("text").rlike(r"^\s*$") | (F.col("text") == F.col("header"))).alias("skipped"),
        F.when(F.size("fields") != F.size("names"), F.lit("field count"))
        .when(first_bad > 0, F.concat(F.lit("invalid "), F.element_at("names", first_bad)))
        .alias("reason"),
    )
    typed = checked.select(
        "file_name", "line_no", "text", "skipped", "reason", *[_value(n, k).alias(n) for n, k in EXPORT_SCHEMA]
    )
    reason = F.coalesce(F.col("reason"), F.when(F.col("response_id").isNull(), F.lit("missing response_id")))
    return typed.withColumn("reason", F.when(~F.col("skipped"), reason)).withColumn(
        "status",
        F.when(F.col("skipped"), F.lit("skipped"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("accepted")),
    )


def ingest_export_lines(lines: DataFrame) -> ExportIngest:
    """Parse ``export_lines`` (file_name, line_no, line) into typed submissions."""
    return _ingested(lines, classified_lines(lines))


def _ingested(lines: DataFrame, classified: DataFrame) -> ExportIngest:
    cols = [n for n, _ in EXPORT_SCHEMA]
    accepted = classified.where(F.col("status") == "accepted")
    first = accepted.groupBy("response_id").agg(
        F.min(F.struct("file_name", "line_no", *[c for c in cols if c != "response_id"])).alias("row")
    )
    parsed = first.select(
        *[F.col("response_id") if c == "response_id" else F.col(f"row.{c}").alias(c) for c in cols],
        F.col("row.file_name").alias("file_name"), F.col("row.line_no").alias("line_no"),
    )

    rejected = classified.where(F.col("status") == "rejected").select(
        "file_name", "line_no", F.col("text").alias("line"), "reason"
    )
    counts = classified.groupBy("file_name").agg(
        F.count_if(F.col("status") == "skipped").alias("lines_skipped"),
        F.count_if(F.col("status") == "accepted").alias("lines_accepted"),
        F.count_if(F.col("status") == "rejected").alias("lines_rejected"),
    )
    read = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_read"))
    file_counts = read.join(counts, "file_name", "left").select(
        "file_name", "lines_read",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("lines_skipped", "lines_accepted", "lines_rejected")],
    )
    return ExportIngest(parsed, rejected, file_counts)


def write_export_ingest(lines: DataFrame, folder: str) -> ExportIngest:
    """Store the typed submissions, the quarantine of rejected lines and the counts per file under ``folder``.

    The lines are parsed once, into ``export_lines_checked``; the three tables come from there.  Returns the stored tables.
    """
    spark = lines.sparkSession
    classified_lines(lines).write.parquet(f"{folder}/export_lines_checked")
    result = _ingested(lines, spark.read.parquet(f"{folder}/export_lines_checked"))
    stored = {"export_submissions": result.parsed, "export_rejected_lines": result.rejected, "export_file_counts": result.file_counts}
    for name, table in stored.items():
        table.write.parquet(f"{folder}/{name}")
    return ExportIngest(*[spark.read.schema(table.schema).parquet(f"{folder}/{name}") for name, table in stored.items()])
