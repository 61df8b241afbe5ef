"""Batch jobs over the stored tables of a data folder.

Each job takes the session and a folder holding ``<table>.parquet`` files,
reads what it needs with declared schemas and returns a lazy DataFrame; the
caller decides whether to collect, write or stream it.  Parameters default to
the values of the production pipelines (10,000 followers, the ``producer``
term list, index ``twitter``...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.functions.time import utc_hour
from birdstream.operators import audit, authors, feed, formats, index, records, terms, words
from birdstream.operators.latest import latest_by
from birdstream.operators.posts import with_doc
from birdstream.session import prepare
from birdstream.sources import archive
from birdstream.sources.archive import read_table
from birdstream.sources.feed import tweet_ingest as ingest_lines

DEFAULT_REPLAY_START = "2026-03-05 00:00:00+00:00"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "tweet_log")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


# --- scans and replays -----------------------------------------------------

def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post topic archive as the record frame, exactly as stored."""
    prepare(spark)
    return archive.topic_scan(spark, archive.table_path(data_dir, "tweet_log"))


def topic_replay_offsets(spark: SparkSession, data_dir: str, start_offsets: dict[int, int] | None = None) -> DataFrame:
    """Replay from given start offsets per partition (all earliest by default)."""
    return archive.replay_from_offsets(_log(spark, data_dir), start_offsets)


def topic_replay_time(spark: SparkSession, data_dir: str, start: str = DEFAULT_REPLAY_START) -> DataFrame:
    """Replay each partition from its first offset stamped at or after ``start``."""
    return archive.replay_from_time(_log(spark, data_dir), start)


# --- per-record extraction -------------------------------------------------

def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author follower count of every record (0 on any failure)."""
    return records.follower_counts(_log(spark, data_dir))


def tweet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document id of every record, NULL where none is usable."""
    return records.tweet_ids(_log(spark, data_dir))


def coordinate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative document id ``topic_partition_offset`` of every record."""
    return records.coordinate_ids(_log(spark, data_dir))


def bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record flagged valid, or rejected with its reason."""
    return records.quarantine_flags(_log(spark, data_dir))


def route_statuses_deletes(spark: SparkSession, data_dir: str, process_deletes: bool = False) -> DataFrame:
    """Records routed to the status or delete topic (deletes only when enabled)."""
    routed = records.route_statuses_deletes(_log(spark, data_dir), process_deletes)
    return routed.select("target", "partition", "offset", "key", "value")


def route_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing with delete notices enabled: statuses and deletes to their topics."""
    return route_statuses_deletes(spark, data_dir, process_deletes=True)


def message_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct values per message kind of the post topic."""
    return records.message_kind_counts(_log(spark, data_dir))


def typed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status rows of the records with a usable id."""
    return formats.typed_statuses(_log(spark, data_dir))


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statuses as self-describing JSON envelope messages."""
    typed = formats.typed_statuses(_log(spark, data_dir))
    return formats.encode_envelopes(typed, formats.TYPED_STATUS_COLUMNS, ["partition", "offset"])


def lowercase_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text line lower-cased, key and coordinates kept."""
    return words.lowercase_values(_table(spark, data_dir, "text_lines"))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word token of each text line."""
    return words.split_words(_table(spark, data_dir, "text_lines"))


# --- filters ----------------------------------------------------------------

def important_tweets(spark: SparkSession, data_dir: str, threshold: int = 10000) -> DataFrame:
    """Records whose author has more than ``threshold`` followers, unchanged."""
    return records.important(_log(spark, data_dir), threshold).select(*archive.RECORD_COLUMNS)


def _pipeline_terms(spark: SparkSession, data_dir: str, pipeline: str) -> DataFrame:
    return terms.pipeline_terms(_table(spark, data_dir, "track_terms"), pipeline)


def keyword_match(spark: SparkSession, data_dir: str, pipeline: str = "producer") -> DataFrame:
    """Records whose post text matches a tracked term of ``pipeline``."""
    return terms.keyword_match(_log(spark, data_dir), _pipeline_terms(spark, data_dir, pipeline))


def matched_terms(spark: SparkSession, data_dir: str, pipeline: str = "producer") -> DataFrame:
    """Per matching record, the sorted names of the terms it matches."""
    tagged = terms.with_matched_terms(_log(spark, data_dir), _pipeline_terms(spark, data_dir, pipeline))
    return tagged.filter(F.size("terms") > 0).select("partition", "offset", "terms")


def term_hourly_counts(spark: SparkSession, data_dir: str, pipeline: str = "producer") -> DataFrame:
    """Matching records and distinct posts per term and hour."""
    tagged = terms.with_matched_terms(_log(spark, data_dir), _pipeline_terms(spark, data_dir, pipeline), keep_doc=True)
    with_id = tagged.select(
        utc_hour("timestamp").alias("hour"), J.string_member("doc", "$.id_str").alias("sid"),
        F.explode("terms").alias("term"),
    )
    return with_id.groupBy("term", "hour").agg(F.count(F.lit(1)).alias("records"), F.count_distinct("sid").alias("posts"))


def effective_track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked-term list cleaned into effective terms per pipeline."""
    return terms.effective_terms(_table(spark, data_dir, "track_terms"))


# --- aggregates and reports --------------------------------------------------

def latest_tweet_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per post id: its greatest record by (timestamp, partition, offset)."""
    valid, _ = records.split_valid(_log(spark, data_dir))
    return latest_by(valid, ["id"], ["timestamp", "partition", "offset"],
                     keep=["value", "timestamp", "partition", "offset"])


def tweet_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the text of every post record."""
    return words.tweet_word_counts(_log(spark, data_dir))


def top_words_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words per hour on the text topic."""
    return words.top_words_hourly(_table(spark, data_dir, "text_lines"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words of the text topic."""
    return words.approx_top_words(_table(spark, data_dir, "text_lines"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per hashtag, each post in its latest version."""
    return words.hashtag_counts(_log(spark, data_dir))


def hashtag_trends_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hour and hashtag, ranked within the hour."""
    return words.hashtag_trends_hourly(_log(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author records, posts, follower range and first/last seen."""
    return authors.author_activity(_log(spark, data_dir))


def important_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Important records per author with their follower range."""
    return authors.important_by_author(_log(spark, data_dir))


def author_latest_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readable follower count per author."""
    return authors.author_latest_followers(_log(spark, data_dir))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the authors' latest follower counts."""
    return authors.approx_follower_quantiles(_log(spark, data_dir))


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rise of an author's follower count above 10,000."""
    return authors.threshold_crossings(_log(spark, data_dir))


def author_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting bursts of at least 20 records with gaps under five minutes."""
    return authors.author_burst_sessions(_log(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 authors with most records and their share."""
    return authors.top_authors(_log(spark, data_dir))


def key_value_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether keyed records carry their payload's author as key."""
    return authors.key_value_consistency(_log(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per hour."""
    return authors.approx_distinct_authors(_log(spark, data_dir))


def daily_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily records, distinct posts, distinct authors and important records."""
    return audit.daily_post_stats(_log(spark, data_dir))


def important_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly share of records from authors above 10,000 followers."""
    return audit.important_share_hourly(_log(spark, data_dir))


def follower_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records passing the follower filter at several thresholds."""
    return audit.follower_threshold_sweep(_log(spark, data_dir))


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, missing offsets and stored copies per partition."""
    return audit.partition_offset_gaps(_log(spark, data_dir))


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and payload bytes per partition and minute."""
    return audit.partition_throughput(_log(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stamped at least a minute before an earlier offset of their partition."""
    return audit.late_record_report(_log(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id with several records: versions and redeliveries."""
    return audit.redelivery_report(_log(spark, data_dir))


def reject_reason_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rejected records by reason."""
    return audit.reject_reason_hourly(_log(spark, data_dir))


def rate_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rate-limit notices and their withheld-post counts."""
    return audit.rate_limit_losses(_log(spark, data_dir))


def retweet_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets per original post."""
    return audit.retweet_sources(_log(spark, data_dir))


def delete_notice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deleted id and whether the snapshot or the archive knows it."""
    return audit.delete_notice_audit(_log(spark, data_dir), _table(spark, data_dir, "tweet_index"))


def delete_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from a deleted post's first record to its first delete notice."""
    return audit.delete_lag(_log(spark, data_dir))


def feed_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids in the landed feed files versus the post topic."""
    fed = feed.feed_ids(_table(spark, data_dir, "feed_lines"))
    topic = records.tweet_ids(_log(spark, data_dir)).select("id")
    joined = audit.id_reconcile(fed, topic, "feed_lines", "topic_records")
    return joined.select("id", "feed_lines", "topic_records",
                         (F.col("feed_lines") > 0).alias("in_feed"), (F.col("topic_records") > 0).alias("in_topic"))


def connector_producer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids delivered by the connector versus the producer topic."""
    connector = formats.connect_statuses(_table(spark, data_dir, "connect_log")).select(F.col("id_str").alias("id"))
    producer = with_doc(_log(spark, data_dir)).select(J.post_id("doc", allow_boolean=False).alias("id"))
    joined = audit.id_reconcile(connector, producer, "connector_records", "producer_records")
    return joined.select("id", "connector_records", "producer_records",
                         (F.col("connector_records") > 0).alias("in_connector"),
                         (F.col("producer_records") > 0).alias("in_producer"))


# --- the document index ------------------------------------------------------

def final_index(spark: SparkSession, data_dir: str, allow_boolean: bool = True) -> DataFrame:
    """The index snapshot with every write of the archive applied, last write wins."""
    return index.final_index(_table(spark, data_dir, "tweet_index"), _log(spark, data_dir), allow_boolean)


def index_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final index without any post named by a delete notice."""
    return index.index_without_deleted(_table(spark, data_dir, "tweet_index"), _log(spark, data_dir))


def index_upsert_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids inserted, replaced or unchanged by applying the archive to the snapshot."""
    snapshot = _table(spark, data_dir, "tweet_index")
    final = index.final_index(snapshot, _log(spark, data_dir), allow_boolean=False)
    return index.upsert_diff(snapshot, final)


def index_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot document: parses, carries its own id, coordinates unique."""
    return index.index_consistency(_table(spark, data_dir, "tweet_index"))


def bulk_index_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action and source lines of a bulk index request for every valid post."""
    valid = index.index_writes(_log(spark, data_dir)).select(
        F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"), "id", "value")
    return index.bulk_action_lines(valid).select("partition", "offset", "id", "action", "source")


# --- connector output --------------------------------------------------------

def connect_envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector messages decoded into typed status and delete rows."""
    return formats.decode_connect(_table(spark, data_dir, "connect_log"))


def connect_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest connector status per post id."""
    return formats.latest_statuses(formats.connect_statuses(_table(spark, data_dir, "connect_log")))


def important_connect_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector statuses whose author has more than 10,000 followers."""
    return formats.important_connect_statuses(_table(spark, data_dir, "connect_log"))


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per connector message schema over time."""
    return formats.envelope_schema_drift(_table(spark, data_dir, "connect_log"))


def connect_restart_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connector records without the copies re-emitted after a restart."""
    return formats.first_copies(_table(spark, data_dir, "connect_log"), ["topic", "key", "value"])


# --- landed feed files -------------------------------------------------------

def tweet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines as unkeyed topic records, blank lines dropped."""
    return ingest_lines(_table(spark, data_dir, "feed_lines"))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: line kinds and a complete last line."""
    return feed.feed_file_audit(_table(spark, data_dir, "feed_lines"))
