"""Streaming and writing jobs over the stored tables of a data folder.

Each job runs its stream (or write) to completion in a fresh folder under
the session's shared folder (``spark.checkpoint.dir``) and returns a batch
read of what it wrote, so the result can be checked like any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.operators import feed as feed_ops
from birdstream.operators import authors, captures, formats, index, influence, keyed_topic, post_tables, records, search, threads
from birdstream.operators.posts import with_doc
from birdstream.operators.terms import effective_terms, pipeline_terms, suggested_terms
from birdstream.session import prepare, run_dir
from birdstream.sources.archive import RECORD_COLUMNS, RECORD_SCHEMA, read_table, stream_table, table_path
from birdstream.sources.avro import read_avro, write_avro
from birdstream.streaming import follower_state, jobs
from birdstream.streaming.runner import read_attempts, read_output, written

# Columns of the topic folders written from landed feed lines.
POSTED_SCHEMA = "file_name STRING, line_no BIGINT, key STRING, value STRING"
STATUS_ENVELOPE_SCHEMA = ("file_name STRING, line_no BIGINT, id_str STRING, user_id STRING, followers_count BIGINT, "
                          "text STRING, envelope STRING, key STRING")


def _path(data_dir: str, name: str) -> str:
    return table_path(data_dir, name)


def important_tweets_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follower filter as a checkpointed stream over the post topic."""
    work = run_dir(spark, "important_tweets_stream")
    out = jobs.important_tweets_stream(spark, _path(data_dir, "tweet_log"), f"{work}/important_tweets",
                                       f"{work}/checkpoint")
    return read_output(spark, out, RECORD_SCHEMA).select(*RECORD_COLUMNS)


def important_tweets_backfill(spark: SparkSession, data_dir: str, threshold: int = 10000) -> DataFrame:
    """Batch backfill of the follower filter, written once to a folder."""
    prepare(spark)
    work = run_dir(spark, "important_tweets_backfill")
    kept = records.important(read_table(spark, data_dir, "tweet_log"), threshold)
    kept.select("partition", "offset", "timestamp", "key", "value", "followers").write.mode("errorifexists").parquet(
        f"{work}/important_tweets")
    return spark.read.parquet(f"{work}/important_tweets")


def _indexer(spark: SparkSession, data_dir: str, job: str, fail_after_batch: int | None = None,
             allow_boolean: bool = True, apply_deletes: bool = False):
    prepare(spark)
    work = run_dir(spark, job)
    snapshot = read_table(spark, data_dir, "tweet_index")
    table = jobs.tweet_indexer(spark, _path(data_dir, "tweet_log"), snapshot, work, allow_boolean=allow_boolean,
                               fail_after_batch=fail_after_batch, apply_deletes=apply_deletes)
    return table, work


def tweet_indexer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexer: bounded batches from the earliest offset, upserted by id."""
    table, _ = _indexer(spark, data_dir, "tweet_indexer")
    return table.read(spark)


def index_with_deletes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming indexer applying delete notices: the live index without deleted posts."""
    table, work = _indexer(spark, data_dir, "index_with_deletes_stream", allow_boolean=False, apply_deletes=True)
    return jobs.indexed_documents(spark, table, work)


def restart_after_failure(spark: SparkSession, data_dir: str, fail_after_batch: int = 2) -> DataFrame:
    """The indexer failing once between a write and its commit, then restarted."""
    table, _ = _indexer(spark, data_dir, "restart_after_failure", fail_after_batch)
    return table.read(spark)


def batch_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received and skipped per indexing batch."""
    _, work = _indexer(spark, data_dir, "batch_record_counts")
    return jobs.batch_counts(spark, work)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts of the text topic: the final count of every word."""
    work = run_dir(spark, "word_count_stream")
    jobs.word_count_stream(spark, _path(data_dir, "text_lines"), work)
    return jobs.latest_word_counts(spark, work)


def word_count_lookup(spark: SparkSession, data_dir: str, words=("bitcoin",)) -> DataFrame:
    """Counts of the given words read from the word-count stream's state."""
    work = run_dir(spark, "word_count_lookup")
    checkpoint = jobs.word_count_stream(spark, _path(data_dir, "text_lines"), work)
    return jobs.lookup_counts(spark, checkpoint, list(words))


def dedup_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post topic without redelivered copies (40-day horizon)."""
    work = run_dir(spark, "dedup_redelivery")
    return jobs.dedup_redelivery(spark, _path(data_dir, "tweet_log"), work)


def fan_out_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two independent readers of the post topic, each with its own checkpoint."""
    work = run_dir(spark, "fan_out_readers")
    return jobs.fan_out(spark, _path(data_dir, "tweet_log"), work)


def backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post topic drained in batches of at most 100 records."""
    work = run_dir(spark, "backlog_drain")
    return jobs.backlog_drain(spark, _path(data_dir, "tweet_log"), work).select(*RECORD_COLUMNS)


def term_counts_windowed_stream(spark: SparkSession, data_dir: str, pipeline: str = "producer") -> DataFrame:
    """Ten-minute term counts by event time with a 30-minute watermark."""
    prepare(spark)
    work = run_dir(spark, "term_counts_windowed_stream")
    terms = pipeline_terms(read_table(spark, data_dir, "track_terms"), pipeline)
    return jobs.term_counts_windowed(spark, _path(data_dir, "tweet_log"), terms, work)


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer: feed lines matching kafka or bitcoin published to the post topic."""
    work = run_dir(spark, "feed_to_topic")
    topic = jobs.feed_to_topic(spark, _path(data_dir, "feed_lines"), work)
    return read_output(spark, topic, POSTED_SCHEMA).select("file_name", "line_no", "key", "value")


def feed_to_important(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer then follower filter: the important posts the topic would receive."""
    work = run_dir(spark, "feed_to_important")
    topic = jobs.feed_to_topic(spark, _path(data_dir, "feed_lines"), work)
    important = jobs.topic_to_important(spark, topic, work)
    return read_output(spark, important, POSTED_SCHEMA + ", followers BIGINT").select(
        "file_name", "line_no", "followers", "value")


def connector_status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connector path: bitcoin statuses from feed lines as JSON envelopes."""
    work = run_dir(spark, "connector_status_ingest")
    status_topic = jobs.connector_ingest(spark, _path(data_dir, "feed_lines"), work)
    return read_output(spark, status_topic, STATUS_ENVELOPE_SCHEMA).select(
        "file_name", "line_no", *feed_ops.STATUS_FIELDS, "envelope")


def avro_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statuses written as Avro files and read back."""
    prepare(spark)
    work = run_dir(spark, "avro_export")
    typed = formats.typed_statuses(read_table(spark, data_dir, "tweet_log")).select(*formats.TYPED_STATUS_COLUMNS)
    return read_avro(spark, write_avro(typed, f"{work}/statuses")).select(*formats.TYPED_STATUS_COLUMNS)


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    valid = index.index_writes(read_table(spark, data_dir, "tweet_log")).select(
        F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"), "id", "value")
    return index.bulk_action_lines(valid).select("partition", "offset", "id", "action", "source")


def bulk_index_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-request lines for every valid post, written as text files that a bulk loader can send.

    :func:`birdstream.sources.bulk.bulk_send` sends the same rows to a live index.
    """
    work = run_dir(spark, "bulk_index_actions")
    actions = _actions(spark, data_dir)
    actions.select(F.concat_ws("\n", "action", "source").alias("value")).write.text(f"{work}/bulk_lines")
    return actions


def bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records and a quarantine of rejects, written per batch; one row per record."""
    work = run_dir(spark, "bad_record_quarantine")
    jobs.quarantine_stream(spark, _path(data_dir, "tweet_log"), work)
    valid = read_attempts(spark, f"{work}/valid").select(
        "partition", "offset", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"), "id")
    rejected = read_attempts(spark, f"{work}/quarantine").select(
        "partition", "offset", F.lit(False).alias("valid"), "reason", F.lit(None).cast("string").alias("id"))
    return valid.unionByName(rejected)


def route_statuses_deletes(spark: SparkSession, data_dir: str, process_deletes: bool = True) -> DataFrame:
    """Statuses and delete notices written to one folder per target topic."""
    prepare(spark)
    work = run_dir(spark, "route_statuses_deletes")
    routed = records.route_statuses_deletes(read_table(spark, data_dir, "tweet_log"), process_deletes)
    routed.select("target", "partition", "offset", "key", "value").write.partitionBy("target").parquet(f"{work}/topics")
    schema = "partition INT, offset BIGINT, key STRING, value STRING, target STRING"
    return spark.read.schema(schema).parquet(f"{work}/topics").select("target", "partition", "offset", "key", "value")


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statuses as JSON envelope messages, written to the status folder."""
    prepare(spark)
    work = run_dir(spark, "envelope_encode")
    typed = formats.typed_statuses(read_table(spark, data_dir, "tweet_log"))
    formats.encode_envelopes(typed, formats.TYPED_STATUS_COLUMNS, ["partition", "offset"]).write.parquet(
        f"{work}/status_topic")
    return spark.read.parquet(f"{work}/status_topic")


def connect_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connector status table, upserted batch by batch from the status topic."""
    work = run_dir(spark, "connect_status_table")
    table = jobs.connect_status_upsert(spark, _path(data_dir, "connect_log"), work)
    return table.read(spark).withColumnRenamed("timestamp", "as_of").select(*formats.STATUS_TABLE_COLUMNS)


def quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skip-bad-records stream: every record as written to the valid folder or, with its reason, to the quarantine."""
    work = run_dir(spark, "quarantine_stream")
    jobs.quarantine_stream(spark, _path(data_dir, "tweet_log"), work)
    valid = read_attempts(spark, f"{work}/valid").select(
        F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"), *RECORD_COLUMNS)
    rejected = read_attempts(spark, f"{work}/quarantine").select(F.lit(False).alias("valid"), "reason", *RECORD_COLUMNS)
    return valid.unionByName(rejected)


def feed_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main path: tracked posts from feed files to the post topic, and from there into the document index."""
    prepare(spark)
    table = jobs.feed_to_index(spark, _path(data_dir, "feed_lines"), read_table(spark, data_dir, "tweet_index"),
                               run_dir(spark, "feed_to_index"))
    return table.read(spark).select("id", "value")


def important_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower filter to its own topic, and running word counts over the texts on that topic."""
    work = run_dir(spark, "important_word_counts")
    topic = jobs.important_tweets_stream(spark, _path(data_dir, "tweet_log"), f"{work}/important_tweets",
                                         f"{work}/checkpoint")
    texts = with_doc(stream_table(spark, topic)).select(J.post_text("doc").alias("value"))
    jobs.word_count_stream(spark, texts, f"{work}/words",
                           publish=lambda counts: counts.write.mode("append").parquet(f"{work}/output_topic"))
    return jobs.latest_word_counts(spark, f"{work}/words")


def republish_lost_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that landed in feed files but never reached the post topic, published to it."""
    prepare(spark)
    lost = feed_ops.lost_posts(read_table(spark, data_dir, "feed_lines"), read_table(spark, data_dir, "tweet_log"))
    return jobs.republish(spark, lost, f"{run_dir(spark, 'republish_lost_posts')}/post_topic")


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post archive rewritten without any record that holds a deleted post."""
    prepare(spark)
    work = run_dir(spark, "purge_deleted_posts")
    return written(post_tables.without_deleted_posts(read_table(spark, data_dir, "tweet_log"), f"{work}/ids"), f"{work}/archive")


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with the post that started its thread, and its depth in it."""
    prepare(spark)
    replies = threads.parents(read_table(spark, data_dir, "tweet_log"))
    return threads.conversation_threads(replies, run_dir(spark, "conversation_threads"))


def load_post_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table, written with tables of authors, hashtags and unusable records.

    Every load writes whole tables to a new folder, so repeating one changes nothing.
    """
    prepare(spark)
    work = run_dir(spark, "load_post_tables")
    log = read_table(spark, data_dir, "tweet_log")
    posts = written(post_tables.posts(log), f"{work}/posts")
    post_tables.authors(posts).write.parquet(f"{work}/authors")
    posts.select("id", F.explode("hashtags").alias("hashtag")).write.parquet(f"{work}/post_hashtags")
    rejected = records.with_reject_reason(log).filter(F.col("reason").isNotNull())
    rejected.select(*RECORD_COLUMNS, "reason").write.parquet(f"{work}/quarantine")
    return posts.select(*post_tables.POST_COLUMNS)


def search_index_by_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a tracked term, scored by relevance; the inverted index is written first."""
    prepare(spark)
    queries = effective_terms(read_table(spark, data_dir, "track_terms")).select(F.col("term").alias("query")).distinct()
    return search.build_and_search(read_table(spark, data_dir, "tweet_index"), queries, run_dir(spark, "search_index_by_terms"))


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors scored by who retweets them, and by who retweets those."""
    prepare(spark)
    work = run_dir(spark, "retweet_influence")
    return influence.influence(influence.retweets(read_table(spark, data_dir, "tweet_log")), work)


def author_threshold_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record at which an author's follower count rose above 10,000, found by a stream with state per author."""
    work = run_dir(spark, "author_threshold_state")
    follower_state.follower_crossings(spark, _path(data_dir, "tweet_log"), work)
    return follower_state.current_crossings(spark, work)


def author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of authors with history: each profile of an author and the time in which it was valid."""
    prepare(spark)
    return written(authors.author_history(read_table(spark, data_dir, "tweet_log")), f"{run_dir(spark, 'author_history')}/history")


def rekey_post_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post topic written again with posts as keys, so that all versions of a post and its delete notice stay in order."""
    prepare(spark)
    keyed = keyed_topic.keyed_by_post(read_table(spark, data_dir, "tweet_log"))
    return written(keyed, f"{run_dir(spark, 'rekey_post_topic')}/topic")


def unify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table of all posts that the topic, the index, the feed files, the connector or a retweet holds."""
    prepare(spark)
    tables = [read_table(spark, data_dir, name) for name in ("tweet_log", "tweet_index", "feed_lines", "connect_log")]
    return written(captures.unified_posts(*tables), f"{run_dir(spark, 'unify_posts')}/posts")


def suggest_track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to track next: words that mark the posts with each tracked term."""
    prepare(spark)
    terms = effective_terms(read_table(spark, data_dir, "track_terms")).select("term").distinct()
    return suggested_terms(read_table(spark, data_dir, "tweet_log"), terms, f"{run_dir(spark, 'suggest_track_terms')}/posts")


def feed_to_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connector path: tracked statuses published from feed files while a typed table follows their topic."""
    table = jobs.feed_to_status_table(spark, _path(data_dir, "feed_lines"), run_dir(spark, "feed_to_status_table"))
    return table.read(spark).select("id_str", "user_id", "followers_count", "text")
