"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state,
keyed by job name.  Each statement reads the harvest tables registered as
views under their names (``topic_records``, ``timelines``, ``follows``,
``follow_changes``); the tests run them with DuckDB and compare them with
the Spark jobs."""

from __future__ import annotations

from reshare.plans import (follow_graph, history, originals,
                           topic_health)

ORACLE_SQL: dict[str, str] = {
    "original_post_reposts": originals.ORIGINAL_POST_REPOSTS_SQL,
    "trending_authors_hourly": history.TRENDING_AUTHORS_HOURLY_SQL,
    "ranking_as_of": history.RANKING_AS_OF_SQL,
    "new_candidates_since": history.NEW_CANDIDATES_SINCE_SQL,
    "top_original_posts": originals.TOP_ORIGINAL_POSTS_SQL,
    "topic_partition_summary": topic_health.PARTITION_SUMMARY_SQL,
    "offset_gaps": topic_health.OFFSET_GAPS_SQL,
    "key_volume": topic_health.KEY_VOLUME_SQL,
    "duplicate_deliveries": topic_health.DUPLICATE_DELIVERIES_SQL,
    "hourly_topic_volume": topic_health.HOURLY_VOLUME_SQL,
    "late_records": topic_health.LATE_RECORDS_SQL,
    "friend_ids": follow_graph.FRIEND_IDS_SQL,
    "follower_counts": follow_graph.FOLLOWER_COUNTS_SQL,
    "mutual_follows": follow_graph.MUTUAL_FOLLOWS_SQL,
    "friends_of_friends": follow_graph.FRIENDS_OF_FRIENDS_SQL,
    "friend_list_changes": follow_graph.FRIEND_LIST_CHANGES_SQL,
    "current_follows": follow_graph.CURRENT_FOLLOWS_SQL,
}
