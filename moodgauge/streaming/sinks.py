"""An upsert log: the stored result of an update-mode streaming aggregation.

Every micro-batch writes the rows it changed into its own ``batch_id=N``
folder (overwriting it, so a replayed batch after a failure writes the same
rows again).  The current table is, per key, the row of the latest batch.
Nothing is read back during streaming; readers resolve the latest rows with
one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.sources.tables import path_status


class UpsertLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def latest(self, spark: SparkSession, schema: str) -> DataFrame:
        """Per key, the row written by the latest batch."""
        if path_status(spark, self.path) is None:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(f"{schema}, batch_id long").option("basePath", self.path).parquet(
            f"{self.path}/batch_id=*"
        )
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
        )
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])
