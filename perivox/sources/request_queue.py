"""A work queue stored as a folder of Parquet files with the `box_requests` table schema."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from perivox.sources.tables import SCHEMAS, read_table_stream


class RequestQueue:
    """A queue of box processing requests. Each request references its box by id only."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, boxes: DataFrame) -> None:
        """Append one request per row of `boxes`, whose ids must be unique."""
        # A random mask avoids id collisions between calls without a shared counter or lock.
        request_id = col("box_id").bitwiseXOR(lit(secrets.randbits(63)))
        boxes.select(
            request_id.alias("request_id"),
            "box_id",
            current_timestamp().alias("sent_at"),
            current_timestamp().alias("received_at"),
        ).write.mode("append").parquet(self.folder)

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["box_requests"]).parquet(self.folder)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return read_table_stream(
            self.spark, "box_requests", self.folder, files_per_batch
        )
