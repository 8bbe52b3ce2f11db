"""Keep the response table current while export files land.

Each micro-batch records the lines it received, then rebuilds every survey
family that received lines from all of that family's lines so far (a late
line can change the first non-null value of an older key) and replaces
only those families in the stored response table. Families without new
files keep their rows. The file source's checkpoint makes each file count
exactly once across restarts, and the batch-keyed line log makes a replayed
batch idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classpulse.operators.ingest import build_responses
from classpulse.sources.rules import RuleBook
from classpulse.sources.response_table import write_responses
from classpulse.sources.tables import SURVEY_ANSWERS
from classpulse.streaming.state import read_state, write_batch


def refresh_batch(batch: DataFrame, batch_id: int, store: str, book: RuleBook) -> None:
    """Apply one batch of landed lines: log them, rebuild and publish the touched families."""
    spark = batch.sparkSession
    lines_path = os.path.join(store, "lines")
    write_batch(batch, lines_path, batch_id, ["family"])
    touched = [r["family"] for r in batch.select("family").distinct().collect()]
    if not touched:
        return
    lines = read_state(spark, lines_path, SURVEY_ANSWERS).where(F.col("family").isin(touched)).drop("batch_id")
    write_responses(build_responses(lines, book), os.path.join(store, "responses"), supplied=touched, keep_if_empty=False)


def start_refresh(spark: SparkSession, landing: str, store: str, checkpoint: str, book: RuleBook,
                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the refresh stream over Parquet export files landing in ``landing``."""
    reader = spark.readStream.schema(SURVEY_ANSWERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda df, bid: refresh_batch(df, bid, store, book)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
