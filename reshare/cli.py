"""Command-line runner: ``python -m reshare.cli JOB [options]``.

Batch jobs read a tables folder (``--tables``) or a topic (``--servers`` for
Kafka, ``--records`` for a folder of exported records) and write their result
as Parquet to ``--output``.  A few jobs also write side outputs:

* ``parse_posts`` and ``malformed_records`` write the rejected records with
  their position and raw value to ``--quarantine``;
* ``ingest_timelines`` and ``ingest_timelines_all_viewers`` publish their
  records to the topic (Kafka with ``--servers``, else a folder laid out by
  topic and partition at ``--output``);
* ``current_follows``, ``post_store_upsert`` and ``latest_timeline_snapshot``
  merge into the persistent table at ``--output``;
* ``follow_prediction`` saves its model to ``--model``.

Streaming jobs need ``--checkpoint``; they process what is available and stop
unless ``--forever`` is given.
"""

from __future__ import annotations

import argparse
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from reshare import jobs
from reshare.functions.records import DEFAULT_TOPIC
from reshare.plans import ingest, learn, quality, recommend, stores
from reshare.session import build_session
from reshare.sinks.topic_sink import TopicSink, with_viewer_header, write_records
from reshare.sources import tables
from reshare.sources.topic import TopicSource, read_topic, read_topic_stream
from reshare.streaming import jobs as streams

STREAM_JOBS = ["who_to_follow_stream", "archive_topic", "stream_dedup_records",
               "stream_parse_quarantine", "stream_author_upsert", "stream_viewer_rankings",
               "stream_trending_authors", "stream_dedup_within_watermark"]

BATCH_JOBS = sorted(name for name, fn in vars(jobs).items()
                    if callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == "reshare.jobs" and name not in STREAM_JOBS)

# Options beside --tables and --output of jobs that do not take them as
# parameters of their function.
OPTIONS = {
    "who_to_follow": ["records", "servers", "topic"],
    "parse_posts": ["records", "servers", "topic", "quarantine"],
    "malformed_records": ["records", "servers", "topic", "quarantine"],
    "follow_prediction": ["records", "servers", "topic", "cutoff", "model"],
    "ingest_timelines": ["viewer", "cap", "servers", "topic", "harvest"],
    "ingest_timelines_all_viewers": ["cap", "servers", "topic", "harvest"],
    **{name: ["records", "servers", "topic", "checkpoint", "forever"] for name in STREAM_JOBS},
}
OPTIONS["stream_parse_quarantine"].append("quarantine")
DEFAULTS = {"topic": DEFAULT_TOPIC, "cap": 200, "harvest": "default", "cutoff": learn.DEFAULT_CUTOFF}
PARAMETERS = {"viewer": "viewer_id", "cap": "cap", "topic": "topic"}


def _records(spark: SparkSession, args) -> DataFrame:
    if args.servers or args.records:
        return read_topic(spark, TopicSource(topic=args.topic, servers=args.servers,
                                             path=args.records))
    return tables.topic_records(spark, args.tables)


def _stream(spark: SparkSession, args) -> DataFrame:
    path = args.records or args.tables
    glob = None if args.records else f"{tables.TOPIC_RECORDS}.parquet"
    return read_topic_stream(spark, TopicSource(topic=args.topic, servers=args.servers,
                                                path=path, glob=glob))


def run_batch(spark: SparkSession, args) -> None:
    name, out = args.job, args.output
    if name == "who_to_follow":
        recommend.who_to_follow_sql(spark, _records(spark, args), args.topic) \
            .write.mode("overwrite").parquet(out)
    elif name in ("parse_posts", "malformed_records"):
        records = _records(spark, args)
        main = (quality.parse_posts(records, args.topic) if name == "parse_posts"
                else quality.malformed_records(records))
        main.write.mode("overwrite").parquet(out)
        if args.quarantine:
            quality.quarantine(records, args.topic).write.mode("overwrite").parquet(args.quarantine)
    elif name in ("ingest_timelines", "ingest_timelines_all_viewers"):
        follows, timelines = tables.follows(spark, args.tables), tables.timelines(spark, args.tables)
        if name == "ingest_timelines":
            recs = ingest.ingest_timelines(follows, timelines, args.viewer, args.cap, args.topic)
        else:
            recs = with_viewer_header(ingest.ingest_timelines_all_viewers(
                follows, timelines, args.cap, args.topic))
        write_records(recs, TopicSink(topic=args.topic, servers=args.servers, path=out),
                      harvest=args.harvest)
    elif name == "current_follows":
        stores.merge_current_follows(spark, out, tables.follows(spark, args.tables),
                                     tables.follow_changes(spark, args.tables))
    elif name == "post_store_upsert":
        stores.merge_post_store(spark, out, tables.timelines(spark, args.tables))
    elif name == "latest_timeline_snapshot":
        stores.merge_timeline_snapshots(spark, out, tables.timelines(spark, args.tables))
    elif name == "follow_prediction":
        learn.follow_prediction(_records(spark, args), tables.follows(spark, args.tables),
                                tables.follow_changes(spark, args.tables), args.cutoff,
                                args.model).write.mode("overwrite").parquet(out)
    else:
        given = {PARAMETERS[option]: getattr(args, option) for option in args.given if option in PARAMETERS}
        getattr(jobs, name)(spark, args.tables, **given).write.mode("overwrite").parquet(out)


def run_stream(spark: SparkSession, args) -> None:
    once, name = not args.forever, args.job
    stream = _stream(spark, args)
    if name == "who_to_follow_stream":
        query = streams.who_to_follow_stream(stream, args.output, args.checkpoint, args.topic, once)
    elif name == "stream_parse_quarantine":
        query = streams.stream_parse_quarantine(stream, args.output, args.quarantine,
                                                args.checkpoint, args.topic, once)
    elif name == "stream_viewer_rankings":
        query = streams.stream_viewer_rankings(stream, tables.follows(spark, args.tables),
                                               args.output, args.checkpoint, args.topic, once)
    elif name in ("archive_topic", "stream_dedup_records"):
        query = getattr(streams, name)(stream, args.output, args.checkpoint, once=once)
    else:
        query = getattr(streams, name)(stream, args.output, args.checkpoint, topic=args.topic,
                                       once=once)
    query.awaitTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reshare", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=sorted(set(BATCH_JOBS) | set(STREAM_JOBS)))
    p.add_argument("--tables", help="folder of harvest tables (Parquet)")
    p.add_argument("--records", help="folder of exported topic records (Parquet)")
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--topic")
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--checkpoint")
    p.add_argument("--model")
    p.add_argument("--viewer", type=int)
    p.add_argument("--cap", type=int)
    p.add_argument("--harvest", help="tag of this harvest run")
    p.add_argument("--cutoff")
    p.add_argument("--forever", action="store_true", default=None, help="keep a stream running")
    return p


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    """The arguments; options that the job would ignore are an error."""
    p = parser()
    args = p.parse_args(argv)
    known = OPTIONS.get(args.job) or [option for option, name in PARAMETERS.items()
                                      if name in signature(getattr(jobs, args.job)).parameters]
    args.given = [name for name, value in vars(args).items()
                  if value is not None and name not in ("job", "tables", "output")]
    if unknown := sorted(set(args.given) - set(known)):
        p.error(f"{args.job} does not take --{', --'.join(unknown)}")
    if args.job == "ingest_timelines" and args.viewer is None:
        p.error("ingest_timelines needs --viewer")
    if args.job in STREAM_JOBS and not args.checkpoint:
        p.error("streaming jobs need --checkpoint")
    for name, value in DEFAULTS.items():
        if getattr(args, name) is None:
            setattr(args, name, value)
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    spark = build_session(app_name=f"reshare-{args.job}")
    if args.job in STREAM_JOBS:
        run_stream(spark, args)
    else:
        run_batch(spark, args)


if __name__ == "__main__":
    main()
