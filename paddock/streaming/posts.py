"""Continuous fan post processing: posts from the topic into stored documents.

Each micro-batch is turned into documents (language model loaded once, before
the stream starts) and stored under its batch id, replacing anything a
replayed batch wrote before, so every post is stored once across restarts.
``processed_at`` is the time each micro-batch runs.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.times import processing_time_iso
from paddock.operators import posts
from paddock.sources.sinks import as_json_messages
from paddock.sources.topics import parse_json_payload, table_stream, tap, topic_stream
from paddock.streaming.common import overwrite_batch, run_until_drained, start

log = logging.getLogger(__name__)

# Message schema of a post on the topic.
MESSAGE_SCHEMA = (
    "user struct<name:string,location:string,description:string,created:string,"
    "followers:bigint,friends:bigint,favourites:bigint,verified:boolean>, "
    "tweet struct<date:string,text:string,hashtags:array<string>,source:string,"
    "is_retweet:boolean>, metadata struct<processed_at:string>")
# Posts per micro-batch when reading the topic.
POSTS_PER_TRIGGER = 100


def documents_batch(batch: DataFrame, batch_id: int, model: PipelineModel, store: str) -> None:
    """Store one micro-batch of typed posts as documents; empty batches are skipped."""
    if not batch.take(1):
        return
    docs = posts.message_documents(batch, model)
    overwrite_batch(docs, store, batch_id)
    log.info("micro-batch %d: %d documents stored", batch_id,
             batch.sparkSession.read.parquet(f"{store}/batch_id={batch_id}").count())


def start_post_stream(messages: DataFrame, model: PipelineModel, store: str, checkpoint: str,
                      trigger: str | None = None):
    """Start the document stream over a stream of typed posts."""
    writer = messages.writeStream.foreachBatch(
        lambda df, bid: documents_batch(df, bid, model, store))
    return start(writer, trigger, checkpoint)


def post_messages_stream(raw_posts: DataFrame) -> DataFrame:
    """Raw posts as topic messages: the typed post as JSON, null fields kept."""
    return as_json_messages(posts.post_messages(raw_posts))


def posts_from_topic(messages: DataFrame) -> DataFrame:
    """Topic messages as typed posts, stamped with the time they are processed."""
    return parse_json_payload(messages, MESSAGE_SCHEMA).withColumn(
        "metadata", F.struct(processing_time_iso().alias("processed_at")))


def start_post_topic_stream(spark: SparkSession, servers: str, model: PipelineModel, store: str,
                            checkpoint: str, topic: str = "f1-tweets",
                            trigger: str | None = "10 seconds"):
    """Production wiring: read the post topic from the earliest offset, at most 100
    posts per micro-batch, show the raw envelope on a console tap, and store
    documents. Returns the (tap, documents) queries."""
    messages = topic_stream(spark, topic, servers, "earliest", POSTS_PER_TRIGGER)
    console = tap(messages)
    docs = start_post_stream(posts_from_topic(messages), model, store, checkpoint, trigger)
    return console, docs


def read_documents(spark: SparkSession, store: str) -> DataFrame:
    """The document store with user, tweet and metadata at top level."""
    return spark.read.parquet(store).select("user", "tweet", "metadata")


def documents_from_table(spark: SparkSession, root: str, model: PipelineModel, work: str,
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the document stream over the landed post table until drained."""
    stream = table_stream(spark, root, "fan_posts", max_files_per_trigger)
    q = start_post_stream(posts.post_messages(stream), model, f"{work}/documents", f"{work}/checkpoint")
    run_until_drained(q)
    return read_documents(spark, f"{work}/documents")
