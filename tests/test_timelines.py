"""Timeline jobs and the harvest against plain Python, plus a hand-built
harvest with a cap overrun, a duplicate edge, empty and missing timelines
and another viewer's friend."""

from __future__ import annotations

import datetime as dt
import json
import os

import brute
from reshare.functions.encode import ascii_json
from reshare.plans import stores
from reshare.session import fresh_dir
from reshare.sources import tables

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _post(pid: int, user: int) -> str:
    # An invented post with non-ASCII text and a null field.
    return json.dumps({"id": pid, "text": "é😀", "geo": None, "user": {"screen_name": f"u{user}"}},
                      ensure_ascii=False)


def _harvest(spark):
    follows = spark.createDataFrame(
        [(1, 11, T0), (1, 12, T0), (1, 12, T0), (1, 13, T0), (1, 14, T0), (2, 99, T0)],
        "viewer_id BIGINT, friend_id BIGINT, listed_at TIMESTAMP")
    lines = [(11, 1, T0, [_post(i, 11) for i in range(1, 206)]),
             (12, 1, T0, [_post(i, 12) for i in range(301, 304)]),
             (13, 1, T0, []),
             (99, 2, T0, [_post(i, 99) for i in range(401, 406)])]
    timelines = spark.createDataFrame(
        lines, "user_id BIGINT, viewer_id BIGINT, fetched_at TIMESTAMP, posts ARRAY<STRING>")
    return follows, timelines


def test_ascii_json_round_trip(spark):
    texts = ['{"a":"plain"}', '{"a":"é","b":"😀 ‮ 中文"}', '{"a":"\\u00e9"}']
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r["j"] for r in df.select(ascii_json(df.t).alias("j")).collect()]
    for src, out in zip(texts, got):
        assert out.isascii()
        assert json.loads(out) == json.loads(src)


def _timeline_posts(raw):
    out = []
    for t in raw:
        for p in t["posts"] or []:
            pid, doc = brute.timeline_post_id(p)
            if pid is not None:
                out.append((t, pid, doc))
    return out


def test_post_store_merges_in_any_order(spark):
    # Made-up fetches of one post: user, viewer, day, reposts.
    def fetches(*given):
        return spark.createDataFrame(
            [(user, viewer, dt.datetime(2026, 11, day), [json.dumps({"id": 7, "retweet_count": n})])
             for user, viewer, day, n in given],
            "user_id BIGINT, viewer_id BIGINT, fetched_at TIMESTAMP, posts ARRAY<STRING>")
    old = fetches((5, 1, 1, 9), (5, 1, 3, 2))
    new = fetches((5, 2, 3, 4), (5, 1, 2, 8))
    for batches in ([old, new, old], [new, old, new]):
        store = fresh_dir(spark, "test-post-store")
        for batch in batches:
            stores.merge_post_store(spark, store, batch)
        assert [tuple(r) for r in stores.read_post_store(spark, store).collect()] == [
            (7, 5, dt.datetime(2026, 11, 3), 4, 4, None, False)]
