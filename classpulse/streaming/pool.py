"""Incremental calibration pool: requests applied as they arrive.

Each micro-batch of requests is judged against the state left by earlier
batches only: the clears seen so far give the generation offset, the
stored seen-learner table says who is already pooled. The batch appends
its new seen learners, their observations, its removals, its cohort
registrations and its requests, each to its own ``batch_id`` partition, so
a replayed batch overwrites its own rows. The pool is the observations
minus those removed later in their generation, which is exactly the batch
replay of all requests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classpulse.operators import calibration as C
from classpulse.sources.tables import POOL_REQUESTS
from classpulse.streaming.state import read_state, write_batch

SEEN = ("generation bigint, user_id bigint, request_id bigint, learner_pos bigint, is_seed boolean, "
        "fetch_id bigint, order struct<requested_at:timestamp_ntz,request_id:bigint>")
REQUESTS = POOL_REQUESTS
OBSERVATIONS = ("generation bigint, request_id bigint, learner_pos bigint, user_id bigint, is_seed boolean, "
                "sprint_pos bigint, module_pos bigint, module_id bigint, module_name string, user_time_spent double, "
                "module_duration double, recommended_minutes double, exercises map<string,double>, "
                "order struct<requested_at:timestamp_ntz,request_id:bigint>")


def pool_batch(batch: DataFrame, batch_id: int, store: str, inputs: C.LessonInputs) -> None:
    spark = batch.sparkSession
    path = lambda name: os.path.join(store, name)
    earlier = read_state(spark, path("requests"), REQUESTS, before=batch_id)
    offset = C.valid_requests(earlier).where(F.col("action") == "clear").count()
    requests = C.valid_requests(batch).withColumn("generation", F.col("generation") + F.lit(offset))
    listed = C.listings(requests, inputs)
    chosen = inputs.chosen_payloads()
    first = listed.join(chosen, "user_id").groupBy("generation", "user_id").agg(
        F.min_by(F.struct("request_id", "learner_pos", "is_seed", "fetch_id", "order"),
                 F.struct("order", "learner_pos")).alias("a"))
    candidates = first.select("generation", "user_id", F.col("a.request_id").alias("request_id"),
                              F.col("a.learner_pos").alias("learner_pos"), F.col("a.is_seed").alias("is_seed"),
                              F.col("a.fetch_id").alias("fetch_id"), F.col("a.order").alias("order"))
    seen_before = read_state(spark, path("seen"), SEEN, before=batch_id).select("generation", "user_id")
    new_seen = candidates.join(seen_before, ["generation", "user_id"], "left_anti")
    observations = new_seen.join(inputs.flat.drop("user_id"), "fetch_id").select(*C.POOL_COLUMNS, "order")
    removals = requests.where(F.col("action") == "remove_module").select(
        "generation", F.col("target").alias("module_id"), "order")
    write_batch(new_seen, path("seen"), batch_id)
    write_batch(observations, path("observations"), batch_id)
    write_batch(removals, path("removals"), batch_id)
    write_batch(C.registered_cohorts(requests, inputs), path("registered"), batch_id)
    write_batch(batch.select("request_id", "requested_at", "action", "target_id"), path("requests"), batch_id)


def start_pool(spark: SparkSession, landing: str, store: str, checkpoint: str, inputs: C.LessonInputs,
               available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(POOL_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing).writeStream \
        .foreachBatch(lambda df, bid: pool_batch(df, bid, store, inputs)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_pool(spark: SparkSession, store: str) -> DataFrame:
    """Surviving observations: each minus a removal of its module later in its generation."""
    obs = read_state(spark, os.path.join(store, "observations"), OBSERVATIONS)
    removals = read_state(spark, os.path.join(store, "removals"),
                          "generation bigint, module_id bigint, order struct<requested_at:timestamp_ntz,request_id:bigint>")
    last_removal = removals.groupBy("generation", "module_id").agg(F.max("order").alias("removed"))
    kept = obs.join(last_removal, ["generation", "module_id"], "left") \
        .where(F.col("removed").isNull() | (F.col("removed") < F.col("order")))
    return kept.select(*C.POOL_COLUMNS)
