"""Exactly-once result tables for streaming aggregations in update mode.

Each micro-batch's changed rows are written to their own ``batch_id=<n>``
folder with overwrite, so a batch replayed after a failure rewrites its own
output instead of adding to it. The current table is the latest row per key
across batches, read with one ``max_by`` aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a table's Parquet files with its declared schema.

    ``folder`` holds the files; ``file_glob`` picks the table's files when
    the folder holds other tables too.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def batch_writer(sink_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")
    return write


def run_update_stream(result: DataFrame, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str | None = None):
    """Start ``result`` in update mode into ``sink_dir``; wait when ``available_now``."""
    writer = (result.writeStream.outputMode("update").foreachBatch(batch_writer(sink_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_current(spark: SparkSession, sink_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row of every key across all written batches."""
    try:
        df = spark.read.parquet(sink_dir)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    others = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in others])
