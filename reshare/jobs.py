"""Every job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the harvest tables as Parquet
(``topic_records``, ``timelines``, ``follows``, ``follow_changes``).  Each
function reads what it needs, runs the job and returns its result as a
DataFrame; streaming jobs run their stream over the folder to completion
(in fresh output and checkpoint folders under ``spark.checkpoint.dir``) and
return what the stream wrote.

Jobs with a viewer parameter default to the smallest viewer id in the
friend lists; jobs with a moment default to :data:`DEFAULT_MOMENT`.  Before
reading, each job sets the session to UTC with adaptive execution on, since
days and hours in the results are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshare.functions.records import DEFAULT_TOPIC, viewer_id_header
from reshare.plans import (approx, backtest, bursts, follow_graph, friend_posts, history, ingest, learn, originals, quality,
                           recommend, signals, stores, timelines as tl, topic_health, viewers)
from reshare.session import apply_session_defaults, fresh_dir
from reshare.sinks import state_table
from reshare.sinks.actions import JsonLinesAction, for_each_post, newest_snapshot
from reshare.sinks.topic_sink import TopicSink, with_viewer_header, write_records
from reshare.sources import tables
from reshare.sources.topic import ENVELOPE, TopicSource, read_topic, read_topic_stream
from reshare.streaming import jobs as streams

DEFAULT_MOMENT = "2026-11-15T00:00:00Z"


def _records(spark: SparkSession, d: str) -> DataFrame:
    apply_session_defaults(spark)
    return tables.topic_records(spark, d)


def _follows(spark: SparkSession, d: str) -> DataFrame:
    apply_session_defaults(spark)
    return tables.follows(spark, d)


def _timelines(spark: SparkSession, d: str) -> DataFrame:
    apply_session_defaults(spark)
    return tables.timelines(spark, d)


def _changes(spark: SparkSession, d: str) -> DataFrame:
    apply_session_defaults(spark)
    return tables.follow_changes(spark, d)


def _first_viewer(spark: SparkSession, d: str) -> Column:
    """The smallest viewer id in the friend lists, as a scalar subquery."""
    return tables.follows(spark, d).select(F.min("viewer_id")).scalar()


def _file_or_folder(d: str, name: str) -> str:
    """A table's path for a stream.  As a pattern it may name one file or a
    folder of part files; a plain path may only name a folder."""
    return f"{d}/{name}[.]parquet"


def _topic_stream(spark: SparkSession, d: str) -> DataFrame:
    apply_session_defaults(spark)
    return read_topic_stream(spark, TopicSource(path=_file_or_folder(d, tables.TOPIC_RECORDS)))


def _table_stream(spark: SparkSession, d: str, name: str) -> DataFrame:
    apply_session_defaults(spark)
    schema = tables.read_table(spark, d, name).schema
    return spark.readStream.schema(schema).parquet(_file_or_folder(d, name))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` in what a stream wrote to ``path``; no rows
    if the stream had no input."""
    if not state_table.exists(spark, path):
        return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    return spark.read.schema(schema).parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- who to follow --------------------------------------------------------

def who_to_follow(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Ranked authors the viewer's friends repost but the viewer does not follow."""
    return recommend.who_to_follow(_records(spark, tables_dir), topic)


def who_to_follow_sql(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The same ranking computed with SQL over named views."""
    return recommend.who_to_follow_sql(spark, _records(spark, tables_dir), topic)


def repost_candidates(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return recommend.repost_candidates(_records(spark, tables_dir), topic)


def top_authors(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return recommend.top_authors(_records(spark, tables_dir), n=n)


def author_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.author_reach(_records(spark, tables_dir))


def who_to_follow_by_author_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.who_to_follow_by_author_id(_records(spark, tables_dir))


def who_to_follow_per_viewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return viewers.who_to_follow_per_viewer(_records(spark, tables_dir),
                                            _follows(spark, tables_dir))


def top_authors_per_viewer(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return viewers.top_authors_per_viewer(_records(spark, tables_dir),
                                          _follows(spark, tables_dir), k)


def ranking_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_MOMENT) -> DataFrame:
    return history.ranking_as_of(_records(spark, tables_dir), as_of)


def new_candidates_since(spark: SparkSession, tables_dir: str,
                         since: str = DEFAULT_MOMENT) -> DataFrame:
    return history.new_candidates_since(_records(spark, tables_dir), since)


def daily_cumulative_top_authors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return history.daily_cumulative_top_authors(_records(spark, tables_dir), k)


def trending_authors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.trending_authors_hourly(_records(spark, tables_dir))


def viewer_author_affinity(spark: SparkSession, tables_dir: str, half_life: float = signals.WEEK) -> DataFrame:
    return signals.viewer_author_affinity(_records(spark, tables_dir), half_life)


def follow_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.follow_attribution(_records(spark, tables_dir), _changes(spark, tables_dir))


def coordinated_reposters(spark: SparkSession, tables_dir: str, window: int = 600) -> DataFrame:
    return signals.coordinated_reposters(_records(spark, tables_dir), window)


def repost_bursts(spark: SparkSession, tables_dir: str, risk: float = 0.01) -> DataFrame:
    return bursts.repost_bursts(_records(spark, tables_dir), risk)


def recommendation_backtest(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_MOMENT,
                            k: int = 10) -> DataFrame:
    return backtest.recommendation_backtest(_records(spark, tables_dir), _follows(spark, tables_dir),
                                            _changes(spark, tables_dir), cutoff, k)


# --- originals ---------------------------------------------------------------

def original_post_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return originals.original_post_reposts(_records(spark, tables_dir))


def top_original_posts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return originals.top_original_posts(_records(spark, tables_dir), n)


def counter_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return originals.counter_versions(_records(spark, tables_dir))


def repost_delay_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return originals.repost_delay_by_author(_records(spark, tables_dir))


# --- payload quality ---------------------------------------------------------

def parse_posts(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                quarantine: str | None = None) -> DataFrame:
    """Typed rows of the valid posts; the other records are written to the
    table at ``quarantine`` (default: a fresh one) with the reason."""
    records = _records(spark, tables_dir)
    quality.quarantine(records, topic).write.mode("overwrite").parquet(quarantine or fresh_dir(spark, "quarantine"))
    return quality.parse_posts(records, topic)


def malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.malformed_records(_records(spark, tables_dir))


def type_error_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.type_error_fields(_records(spark, tables_dir))


def payload_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payload_field_coverage(_records(spark, tables_dir))


def handle_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.handle_case_collisions(_records(spark, tables_dir))


def renamed_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.renamed_authors(_records(spark, tables_dir))


def following_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.following_flag_conflicts(_records(spark, tables_dir),
                                            _follows(spark, tables_dir))


# --- topic health ------------------------------------------------------------

def replay_topic(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return topic_health.replay_topic(_records(spark, tables_dir), topic)


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.topic_partition_summary(_records(spark, tables_dir))


def rebuild_topic(spark: SparkSession, tables_dir: str, partitions: int = 24, topic_path: str | None = None) -> DataFrame:
    """Write the post topic and its backfill, in order of time, to a new topic
    with more partitions at ``topic_path`` (default: a fresh one); read it back.
    A topic that has been rebuilt there stays as it is."""
    path = topic_path or fresh_dir(spark, "topic")
    merged = topic_health.merged_topic(_records(spark, tables_dir), [DEFAULT_TOPIC, f"{DEFAULT_TOPIC}-backfill"], partitions)
    write_records(merged, TopicSink(path=path), "rebuilt",
                  order=["timestamp", "source_topic", "source_partition", "source_offset"])
    return read_topic(spark, TopicSource(path=path)).select("partition", "offset", "key", "value", "timestamp", "headers")


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.offset_gaps(_records(spark, tables_dir))


def key_partition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.key_partition_conflicts(_records(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.duplicate_deliveries(_records(spark, tables_dir))


def key_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.key_volume(_records(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str, delay_seconds: float = 600.0) -> DataFrame:
    return topic_health.late_records(_records(spark, tables_dir), delay_seconds)


def hourly_topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_health.hourly_topic_volume(_records(spark, tables_dir))


# --- approximate -------------------------------------------------------------

def approx_author_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_author_reach(_records(spark, tables_dir))


def approx_distinct_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_candidates(_records(spark, tables_dir))


def approx_heavy_authors(spark: SparkSession, tables_dir: str, phi: float = 0.01,
                         eps: float = 0.001) -> DataFrame:
    return approx.approx_heavy_authors(_records(spark, tables_dir), phi, eps)


def approx_counter_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_counter_quantiles(_records(spark, tables_dir))


def similar_authors_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.similar_authors(_records(spark, tables_dir))


def author_cooccurrence(spark: SparkSession, tables_dir: str, support: int = 2) -> DataFrame:
    return approx.author_cooccurrence(_records(spark, tables_dir), support)


# --- follow graph ------------------------------------------------------------

def friend_ids(spark: SparkSession, tables_dir: str, viewer_id: int | None = None) -> DataFrame:
    follows = _follows(spark, tables_dir)
    v = viewer_id if viewer_id is not None else _first_viewer(spark, tables_dir)
    return follow_graph.friend_ids(follows, v)


def current_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the follow state into a fresh persistent table and return the
    followed pairs."""
    store = fresh_dir(spark, "current-follows")
    stores.merge_current_follows(spark, store, _follows(spark, tables_dir),
                                 _changes(spark, tables_dir))
    return stores.read_current_follows(spark, store)


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_graph.follower_counts(_follows(spark, tables_dir))


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_graph.mutual_follows(_follows(spark, tables_dir))


def friends_of_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_graph.friends_of_friends(_follows(spark, tables_dir))


def follow_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_graph.follow_graph_pagerank(_follows(spark, tables_dir))


def personalized_pagerank(spark: SparkSession, tables_dir: str,
                          viewer_id: int | None = None) -> DataFrame:
    follows = _follows(spark, tables_dir)
    if viewer_id is None:
        viewer_id = follows.select(F.min("viewer_id")).first()[0]
    return follow_graph.personalized_pagerank(follows, viewer_id)


def follow_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_graph.follow_graph_components(_follows(spark, tables_dir))


def follow_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_graph.follow_communities(_follows(spark, tables_dir))


def friend_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_graph.friend_list_changes(_follows(spark, tables_dir))


# --- timelines and harvest ----------------------------------------------------

def _published(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Append ``records`` to a fresh topic folder and read the topic back."""
    path = fresh_dir(spark, "topic")
    write_records(records, TopicSink(path=path), harvest="all")
    return read_topic(spark, TopicSource(path=path))


def ingest_timelines(spark: SparkSession, tables_dir: str, viewer_id: int | None = None,
                     cap: int = 200) -> DataFrame:
    v = viewer_id if viewer_id is not None else _first_viewer(spark, tables_dir)
    records = ingest.ingest_timelines(_follows(spark, tables_dir), _timelines(spark, tables_dir), v, cap)
    return _published(spark, records).select("key", "value", "topic", "partition")


def ingest_timelines_all_viewers(spark: SparkSession, tables_dir: str, cap: int = 200) -> DataFrame:
    records = ingest.ingest_timelines_all_viewers(_follows(spark, tables_dir), _timelines(spark, tables_dir), cap)
    return _published(spark, with_viewer_header(records)).select(
        "key", "value", "topic", "partition", viewer_id_header("headers").alias("viewer_id"))


def harvest_and_rank(spark: SparkSession, tables_dir: str, cap: int = 200, topic_path: str | None = None,
                     harvest: str = "all") -> DataFrame:
    """Add every viewer's harvest to the topic at ``topic_path`` (default: a
    fresh one) and rank each viewer's authors from the records read back."""
    path = topic_path or fresh_dir(spark, "topic")
    posts = ingest.newest_friend_posts(_follows(spark, tables_dir), _timelines(spark, tables_dir), cap, all_copies=True)
    write_records(with_viewer_header(ingest.as_records(posts)), TopicSink(path=path), harvest)
    return viewers.harvest_ranking(read_topic(spark, TopicSource(path=path)))


def ingest_reconciliation(spark: SparkSession, tables_dir: str, cap: int = 200) -> DataFrame:
    return ingest.ingest_reconciliation(_follows(spark, tables_dir),
                                        _timelines(spark, tables_dir),
                                        _records(spark, tables_dir), cap)


def flatten_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.flatten_timelines(_timelines(spark, tables_dir))


def latest_posts_per_friend(spark: SparkSession, tables_dir: str, cap: int = 200) -> DataFrame:
    return tl.latest_posts_per_friend(_timelines(spark, tables_dir), cap)


def post_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the timeline exports into a fresh post store and return it."""
    store = fresh_dir(spark, "post-store")
    stores.merge_post_store(spark, store, _timelines(spark, tables_dir))
    return stores.read_post_store(spark, store)


def latest_timeline_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the newest fetch per (viewer, friend) into a fresh table and
    return it."""
    store = fresh_dir(spark, "timeline-snapshots")
    stores.merge_timeline_snapshots(spark, store, _timelines(spark, tables_dir))
    return state_table.read_table(spark, store)


def harvest_coverage(spark: SparkSession, tables_dir: str, cap: int = 200) -> DataFrame:
    return tl.harvest_coverage(_follows(spark, tables_dir),
                               _timelines(spark, tables_dir), cap)


def fetch_health_daily(spark: SparkSession, tables_dir: str, cap: int = 200) -> DataFrame:
    return tl.fetch_health_daily(_timelines(spark, tables_dir), cap)


def repost_share_by_friend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.repost_share_by_friend(_timelines(spark, tables_dir))


def friend_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.friend_daily_activity(_timelines(spark, tables_dir))


def friend_author_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.friend_author_diversity(_timelines(spark, tables_dir))


def deleted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friend_posts.deleted_posts(_timelines(spark, tables_dir))


def sink_custom_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand every harvested (friend, post) pair to an action that appends it
    as a JSON line to a shared folder, then read back what it wrote."""
    out = fresh_dir(spark, "custom-action")
    pairs = ingest.newest_friend_posts(_follows(spark, tables_dir),
                                       _timelines(spark, tables_dir))
    for_each_post(pairs, JsonLinesAction(out))
    return spark.read.schema("friend_id BIGINT, post STRING").json(out)


# --- learning ----------------------------------------------------------------

def follow_prediction(spark: SparkSession, tables_dir: str,
                      cutoff: str = learn.DEFAULT_CUTOFF) -> DataFrame:
    model_path = fresh_dir(spark, "follow-model")
    return learn.follow_prediction(_records(spark, tables_dir), _follows(spark, tables_dir),
                                   _changes(spark, tables_dir), cutoff, model_path)


def author_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.author_embeddings(_records(spark, tables_dir), _follows(spark, tables_dir))


# --- streams -----------------------------------------------------------------

def who_to_follow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming ranking over the topic and return its latest
    snapshot, numbered."""
    out, chk = fresh_dir(spark, "wtf-stream"), fresh_dir(spark, "wtf-stream-chk")
    _run(streams.who_to_follow_stream(_topic_stream(spark, tables_dir), out, chk))
    return newest_snapshot(spark, out).select(
        "retweeted_tweet_user", "number_connections_who_retweeted", "max_retweet",
        "max_favourite", "position")


def sink_console(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """Print the ranking after every micro-batch, for watching the stream
    while developing; returns the last one."""
    out, chk = fresh_dir(spark, "console"), fresh_dir(spark, "console-chk")
    _run(streams.who_to_follow_stream(_topic_stream(spark, tables_dir), out, chk, print_rows=rows))
    return newest_snapshot(spark, out)


def archive_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = fresh_dir(spark, "archive"), fresh_dir(spark, "archive-chk")
    _run(streams.archive_topic(_topic_stream(spark, tables_dir), out, chk))
    # With a schema of its own, topic "007" doesn't come back as the number 7.
    return _stored(spark, out, ENVELOPE.toDDL() + ", day DATE")


def stream_dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = fresh_dir(spark, "dedup"), fresh_dir(spark, "dedup-chk")
    _run(streams.stream_dedup_records(_topic_stream(spark, tables_dir), out, chk))
    return spark.read.parquet(out)


def stream_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, bad = fresh_dir(spark, "parsed"), fresh_dir(spark, "quarantine")
    chk = fresh_dir(spark, "parsed-chk")
    _run(streams.stream_parse_quarantine(_topic_stream(spark, tables_dir), parsed, bad, chk))
    return spark.read.parquet(parsed).drop("batch")


def stream_author_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, chk = fresh_dir(spark, "author-totals"), fresh_dir(spark, "author-totals-chk")
    _run(streams.stream_author_upsert(_topic_stream(spark, tables_dir), table, chk))
    return _stored(spark, table, "screen_name STRING, number_connections_who_retweeted BIGINT, max_retweet INT,"
                                 " max_favourite INT")


def stream_viewer_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, chk = fresh_dir(spark, "viewer-rankings"), fresh_dir(spark, "viewer-rankings-chk")
    _run(streams.stream_viewer_rankings(_topic_stream(spark, tables_dir),
                                        _follows(spark, tables_dir), table, chk))
    return _stored(spark, table, "viewer_id BIGINT, author_id BIGINT, reposts BIGINT, distinct_friends BIGINT,"
                                 " max_retweet INT, max_favourite INT")


def stream_trending_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = fresh_dir(spark, "trending"), fresh_dir(spark, "trending-chk")
    _run(streams.stream_trending_authors(_topic_stream(spark, tables_dir), out, chk))
    return spark.read.parquet(out)


def stream_dedup_within_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = fresh_dir(spark, "wm-dedup"), fresh_dir(spark, "wm-dedup-chk")
    _run(streams.stream_dedup_within_watermark(_topic_stream(spark, tables_dir), out, chk))
    return spark.read.parquet(out)


def stream_follow_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, chk = fresh_dir(spark, "follow-state"), fresh_dir(spark, "follow-state-chk")
    _run(streams.stream_follow_state(_table_stream(spark, tables_dir, tables.FOLLOW_CHANGES),
                                     table, chk))
    return _stored(spark, table, "viewer_id BIGINT, target_id BIGINT, followed BOOLEAN, changed_at TIMESTAMP")


def stream_ingest_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = fresh_dir(spark, "stream-ingest"), fresh_dir(spark, "stream-ingest-chk")
    _run(streams.stream_ingest_timelines(_table_stream(spark, tables_dir, tables.TIMELINES),
                                         _follows(spark, tables_dir), out, chk))
    return spark.read.parquet(out).select("key", "value", "topic", "partition", "viewer_id",
                                          "fetched_at")


def friend_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep friends' posting sessions current in a fresh table while timeline
    exports arrive, and return them."""
    table, chk = fresh_dir(spark, "sessions"), fresh_dir(spark, "sessions-chk")
    _run(streams.stream_friend_sessions(_table_stream(spark, tables_dir, tables.TIMELINES), table, chk))
    return friend_posts.friend_sessions(_stored(
        spark, table, "user_id BIGINT, post_id BIGINT, created_at TIMESTAMP, is_repost BOOLEAN,"
                      " session_start TIMESTAMP"))


def stream_repost_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert viewers of posts that several friends repost within a day, in a
    fresh table, and return the alerts."""
    table, chk = fresh_dir(spark, "alerts"), fresh_dir(spark, "alerts-chk")
    _run(streams.stream_repost_alerts(_topic_stream(spark, tables_dir), _follows(spark, tables_dir), table, chk))
    return signals.repost_alerts(_stored(
        spark, table, "viewer_id BIGINT, original_id STRING, author_id BIGINT, friend_id BIGINT,"
                      " created_at TIMESTAMP, alerted_at TIMESTAMP, friend_ids ARRAY<BIGINT>"))
