"""Standalone jobs on stored tiers, configured by paths and times.

Run from the command line::

    python -m memtier.plans.jobs stream (--topic PATH | --kafka OPTION=VALUE ...) --tier MS=PATH ...
        --checkpoint PATH [--quarantine PATH] [--every "10 seconds"] [--watermark "1 hour"]
    python -m memtier.plans.jobs refresh --fine PATH --coarse PATH [--as-of ISO]
    python -m memtier.plans.jobs repair --fine PATH --coarse PATH
    python -m memtier.plans.jobs rebuild --fine PATH --target PATH [--anchor ISO] [--table NAME]
    python -m memtier.plans.jobs compact --source PATH --dest PATH [--table NAME]
    python -m memtier.plans.jobs retain --fine PATH --coarse PATH --dest PATH --cutoff ISO [--table NAME]
    python -m memtier.plans.jobs export --fine PATH --url JDBC_URL [--table NAME] [--rejects PATH]
        [--after ISO] [--until ISO]
    python -m memtier.plans.jobs replay --quarantine PATH --readings PATH --remaining PATH

The tiers of ``stream``, ``refresh``, ``repair`` and ``export`` can stand in a
table of any Spark connector: give ``format=NAME,OPTION=VALUE,...`` for the path.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memtier.operators import messages, rollup, tiers
from memtier.schemas import QUARANTINE, READING
from memtier.sinks import jdbc
from memtier.sinks.tier_table import (
    CLOCK,
    append_points,
    append_versions,
    newest_stamp,
    switch_table,
    write_new_tier,
    write_versions,
)
from memtier.sources.tables import ConnectorTable, newest_day, read_tier, read_written
from memtier.sources.topic import read_topic_stream
from memtier.streaming import jobs as streaming

UTC = dt.timezone.utc
FAR = dt.datetime(9999, 12, 31, tzinfo=UTC)


def _max_micros(tier: DataFrame) -> int | None:
    return tier.agg(F.max(F.unix_micros("time"))).first()[0]


def _written_in_run(spark: SparkSession, path: str, stamp: int, after: int | None = None) -> DataFrame:
    """The points that a run wrote, looked for only past ``after`` if the run added none before."""
    tier = read_tier(spark, path)
    if after is not None:
        tier = tiers.in_range(tier, rollup.ts_literal(after), rollup.ts_literal(FAR))
    return tiers.current_points(tier.where(F.col("written_at") == F.timestamp_micros(F.lit(stamp)))).drop(
        "written_at"
    )


def refresh_rollup(spark: SparkSession, fine_path: str, coarse_path: str, as_of=None) -> DataFrame:
    """Adds every finished 5-minute bucket since the coarse tier's newest point.

    Reads two scalars (the resume point and, by default, the clock) from the
    newest day of each tier, then runs one filtered scan, one aggregate and one
    append. New points have no earlier versions, so stamps of older days do not
    matter. An empty coarse
    tier is bootstrapped from all history. Returns the points this run wrote.
    """
    fine = read_tier(spark, fine_path)
    coarse = read_tier(spark, coarse_path)
    newest = newest_day(coarse)
    anchor = _max_micros(newest)
    if anchor is None:
        new = rollup.rollup_bootstrap(fine)
    else:
        if as_of is None:
            latest = _max_micros(newest_day(fine))
            if latest is None:
                return _written_in_run(spark, coarse_path, -1)
            as_of = latest + 1000
        new = rollup.rollup_catch_up(fine, anchor, as_of)
    CLOCK.pass_over(newest_stamp(newest))
    stamp = append_points(new, coarse_path, CLOCK.next())
    return _written_in_run(spark, coarse_path, stamp, anchor)


def repair_rollup(spark: SparkSession, fine_path: str, coarse_path: str) -> DataFrame:
    """Redoes the 5-minute buckets whose 1-minute points came or changed after them.

    Returns the points written. A second run without new 1-minute writes
    finds nothing to do, as repaired points are stamped after all they rest on.
    """
    fine, coarse = read_tier(spark, fine_path), read_tier(spark, coarse_path)
    first, last = coarse.agg(F.min(F.unix_micros("time")), F.max(F.unix_micros("time"))).first()
    if first is None:
        return _written_in_run(spark, coarse_path, -1)
    for tier in (fine, coarse):
        CLOCK.pass_over(newest_stamp(tier))
    stamp = append_points(rollup.rollup_repair(fine, coarse, first, last), coarse_path, CLOCK.next())
    return _written_in_run(spark, coarse_path, stamp)


def replay_quarantine(spark: SparkSession, quarantine_path: str, readings_path: str, remaining_path: str) -> None:
    """Parses quarantined records again and adds the readings they now give.

    A reading is known by its record and place, so a second replay adds none.
    What still fails goes with its reason to ``remaining_path``, the next
    quarantine, which must be new.
    """
    held = read_written(spark, quarantine_path, QUARANTINE)
    again = messages.replayed(held.where("pos is null"))
    known = read_written(spark, readings_path, READING).select(*messages.RECORD_ID, "pos")
    won = again.where("reason is null").select(*READING.fieldNames())
    won.join(known, [*messages.RECORD_ID, "pos"], "left_anti").select(*READING.fieldNames()).write.mode("append").parquet(
        readings_path
    )
    failing = again.where("reason is not null").select(*QUARANTINE.fieldNames())
    failing.union(held.where("pos is not null")).write.mode("errorifexists").parquet(remaining_path)


def run_stream(
    spark: SparkSession,
    tier_paths: dict[int, str],
    checkpoint: str,
    topic: str | None = None,
    kafka: dict | None = None,
    quarantine: str | None = None,
    every: str | None = None,
    watermark: str | None = None,
) -> None:
    """Keeps one tier table per window size, and a quarantine, from one topic.

    Runs until it is stopped or, without ``every``, until all records there
    at the start are done. Kafka delivers each record once to a checkpointed
    query, so its record ids are not kept in state.
    """
    trigger = {"processingTime": every} if every else None
    once = kafka is not None
    source = lambda: read_topic_stream(spark, topic, kafka)
    started = [
        streaming.start_tier_stream(
            source(), tier_paths, f"{checkpoint}/tiers", trigger, watermark, deduplicate=not once
        )
    ]
    if quarantine:
        started.append(
            streaming.start_quarantine(source(), quarantine, f"{checkpoint}/quarantine", trigger, deduplicate=not once)
        )
    while any(query.isActive for query in started):
        spark.streams.awaitAnyTermination()
        spark.streams.resetTerminated()
    for query in started:
        query.awaitTermination()


def rebuild_rollup(
    spark: SparkSession, fine_path: str, target_path: str, anchor, as_of=None, table: str | None = None
) -> DataFrame:
    """Rebuilds the whole 5-minute tier at a new ``target_path``.

    With ``table`` the readers of that SQL name are switched to the new tier
    once it is complete; one without points is not switched to.
    """
    fine = read_tier(spark, fine_path)
    if as_of is None:
        as_of = (_max_micros(fine) or 0) + 1000
    rebuilt = rollup.rollup_catch_up(fine, anchor, as_of)
    write_new_tier(rebuilt, target_path)
    written = read_tier(spark, target_path)
    if table and not written.isEmpty():
        switch_table(spark, table, target_path)
    return tiers.current_points(written).drop("written_at")


def compact_tier(spark: SparkSession, source_path: str, dest_path: str, table: str | None = None) -> DataFrame:
    """Writes the current version of every point of a tier log to ``dest_path``.

    The compacted copy is written completely to a new location and checked
    (same number of points as the log) before it is returned and, with
    ``table``, before readers of that SQL name are switched to it. The old log
    is left untouched. A rerun finds the copy and checks it again.
    """
    log = read_tier(spark, source_path)
    if read_tier(spark, dest_path).isEmpty():
        append_versions(tiers.current_versions(log), dest_path)
    compacted = read_tier(spark, dest_path)
    expected = tiers.count_points(log).first()[0]
    written = compacted.count()
    if written != expected:
        raise RuntimeError(f"compaction wrote {written} points, the log holds {expected}")
    if table and written:
        switch_table(spark, table, dest_path)
    return compacted


def retain_tier(
    spark: SparkSession, fine_path: str, coarse_path: str, dest_path: str, cutoff, table: str | None = None
) -> DataFrame:
    """Writes the 1-minute tier to a new ``dest_path`` without points that the 5-minute tier has settled.

    A point goes if its 5-minute bucket ends by ``cutoff`` and was rolled up
    after the last write to it; all others stay, however old. The log is
    checked for new writes before, with ``table``, readers of that SQL name
    are switched to it (not to one without points); the old log is left for
    queries still running. Fails if the log was written to meanwhile or something stands at ``dest_path``.
    """
    fine, coarse = read_tier(spark, fine_path), read_tier(spark, coarse_path)
    first, last = coarse.agg(F.min(F.unix_micros("time")), F.max(F.unix_micros("time"))).first()
    before = newest_stamp(fine), fine.count()
    if first is None:
        kept = tiers.current_versions(fine)
    else:
        kept = rollup.without_buckets(fine, rollup.settled_buckets(fine, coarse, first, last, cutoff), first)
    write_versions(kept, dest_path)
    log = read_tier(spark, fine_path)
    if (newest_stamp(log), log.count()) != before:
        raise RuntimeError(f"{fine_path} was written to while it was copied; {dest_path} is not in use")
    written = read_tier(spark, dest_path)
    if table and not written.isEmpty():
        switch_table(spark, table, dest_path)
    return written


def export_tier(
    spark: SparkSession, fine_path, url: str, table: str = "KeyStats", rejects: str | None = None, after=None, until=None
) -> DataFrame:
    """Exports the current points with ``after`` < time <= ``until`` to a relational table.

    Points stored there before are skipped, so a rerun adds none. Returns the
    points looked at.
    """
    bounds = rollup.ts_literal(after or 0), rollup.ts_literal(until or FAR)
    points = tiers.current_points(tiers.in_range(read_tier(spark, fine_path), *bounds))
    jdbc.export(spark, points, url, table, rejects)
    return points


def _place(text: str) -> str | ConnectorTable:
    """A path, or a connector's table from ``format=NAME,OPTION=VALUE,...``."""
    if not text.startswith("format="):
        return text
    options = _pairs(text.split(","))
    return ConnectorTable(options.pop("format"), options)


def _parse_time(text: str | None):
    if text is None:
        return None
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def _pairs(texts: list[str] | None) -> dict[str, str]:
    return dict(text.split("=", 1) for text in texts or ())


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="memtier.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("stream")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic")
    source.add_argument("--kafka", action="append", metavar="OPTION=VALUE")
    p.add_argument("--tier", action="append", required=True, metavar="MS=PATH")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--every")
    p.add_argument("--watermark")
    p = sub.add_parser("repair")
    p.add_argument("--fine", required=True)
    p.add_argument("--coarse", required=True)
    p = sub.add_parser("retain")
    p.add_argument("--fine", required=True)
    p.add_argument("--coarse", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--cutoff", required=True)
    p.add_argument("--table")
    p = sub.add_parser("export")
    p.add_argument("--fine", required=True)
    p.add_argument("--url", required=True)
    p.add_argument("--table", default="KeyStats")
    p.add_argument("--rejects")
    p.add_argument("--after")
    p.add_argument("--until")
    p = sub.add_parser("replay")
    p.add_argument("--quarantine", required=True)
    p.add_argument("--readings", required=True)
    p.add_argument("--remaining", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("--fine", required=True)
    p.add_argument("--coarse", required=True)
    p.add_argument("--as-of")
    p = sub.add_parser("rebuild")
    p.add_argument("--fine", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--anchor", default="2026-03-01T00:00:00")
    p.add_argument("--table")
    p.add_argument("--as-of")
    p = sub.add_parser("compact")
    p.add_argument("--source", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"memtier-{args.job}").getOrCreate()
    if args.job == "stream":
        tier_paths = {int(size): _place(path) for size, path in _pairs(args.tier).items()}
        kafka = _pairs(args.kafka) or None
        run_stream(spark, tier_paths, args.checkpoint, args.topic, kafka, args.quarantine, args.every, args.watermark)
        return
    if args.job == "replay":
        replay_quarantine(spark, args.quarantine, args.readings, args.remaining)
        return
    if args.job == "refresh":
        out = refresh_rollup(spark, _place(args.fine), _place(args.coarse), _parse_time(args.as_of))
    elif args.job == "repair":
        out = repair_rollup(spark, _place(args.fine), _place(args.coarse))
    elif args.job == "retain":
        out = retain_tier(spark, args.fine, args.coarse, args.dest, _parse_time(args.cutoff), args.table)
    elif args.job == "export":
        after, until = _parse_time(args.after), _parse_time(args.until)
        out = export_tier(spark, _place(args.fine), args.url, args.table, args.rejects, after, until)
    elif args.job == "rebuild":
        anchor, as_of = _parse_time(args.anchor), _parse_time(args.as_of)
        out = rebuild_rollup(spark, args.fine, args.target, anchor, as_of, args.table)
    else:
        out = compact_tier(spark, args.source, args.dest, args.table)
    print(f"{args.job}: {out.count()} points")


if __name__ == "__main__":
    main()
