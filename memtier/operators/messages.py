"""Topic records -> typed messages -> pool readings, with rejects.

A record is named by (topic, kafka_partition, kafka_offset); rows sharing it
are copies of one record read twice and count once. Equal text under another
offset is another record (a producer retry) and counts again.

The payload is parsed once with ``from_json`` (every leaf read as text, see
``schemas.message_text``), reduced to the few columns a consumer asks
for, and only then de-duplicated by record id. The de-duplication is a
``dropDuplicates(id)``, planned as ``groupBy(id).agg(first(...))`` on a batch
and as a stateful de-duplication on a stream: on a batch it pre-aggregates copies on the map side
(a hot record copied many times never lands whole in one task), and filters
placed after it cannot be pushed back onto the JSON text, which would make
Catalyst parse each payload several times.

Acceptance, first reason that applies:
  unparseable    value null, empty, not JSON, or not one JSON object and nothing else
  no_value       the object has no (non-null) ``value`` member
  bad_number     some ``utilization`` is text that is not a number
  no_event_time  no integer ``metadata.ms`` (event-time mode only)
Within an accepted record, a non-null pool element without a name is
rejected on its own as ``no_name``, and one whose utilization exceeds 64 bits
as ``bad_number``; the other elements stay. Null elements are skipped but keep
their place in the 0-based ``pos`` numbering. A header, value, list or
metadata of another JSON type than declared is read as missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memtier.functions.clocks import clock_as_utc
from memtier.functions.numbers import lenient_long, not_a_number, out_of_range, strict_long
from memtier.functions.timecols import millis_to_ts
from memtier.schemas import CORRUPT_COLUMN, HEADER_FIELDS, METADATA_FIELDS, POOL_FIELDS, enclosed_message, message_text

RECORD_ID = ("topic", "kafka_partition", "kafka_offset")

REASON_UNPARSEABLE = "unparseable"
REASON_NO_VALUE = "no_value"
REASON_BAD_NUMBER = "bad_number"
REASON_NO_EVENT_TIME = "no_event_time"
REASON_NO_NAME = "no_name"

# Only JSON as its standard has it: no single quotes, no NaN or Infinity.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Record-level columns a consumer may ask for, as expressions over the parsed
# message ``m`` and the raw record.
_RECORD_FIELDS = {
    "broker_ts": lambda m: F.col("broker_ts"),
    "msg_key": lambda m: F.col("msg_key"),
    "value": lambda m: F.col("value"),
    "event_ms": lambda m: strict_long(m["metadata"]["ms"]),
    "sensor_id": lambda m: lenient_long(m["header"]["sensor_id"]),
    "utctime": lambda m: m["metadata"]["utctime"],
    "localtime": lambda m: m["metadata"]["localtime"],
}

# Pool-level fields: numbers truncated toward zero, missing or null read as 0.
_POOL_FIELDS = {
    "allocated": lambda e: F.coalesce(lenient_long(e["allocated"]), F.lit(0)),
    "utilization": lambda e: F.coalesce(lenient_long(e["utilization"]), F.lit(0)),
    "name": lambda e: e["name"],
    "size": lambda e: F.coalesce(lenient_long(e["size"]), F.lit(0)),
    "oversized": lambda e: out_of_range(e["utilization"]),
}


# Names and ends the lists that enclose a payload. No text can hold it by chance or by intent.
_MARK = f"end{uuid.uuid4().hex}"


def parse_payload(
    raw: DataFrame, header: Iterable[str] = (), pool: Iterable[str] = ("name", "utilization"), metadata: Iterable[str] = ("ms",)
) -> DataFrame:
    """Adds ``_parsed`` (no row is dropped): the message, null if the payload is not one JSON object.

    The message has the members named for its header, pools and metadata.

    The parser would pass over anything after a complete value. The payload is
    therefore read as the only element of a list that is followed by a list with
    the end mark: text that goes on after the message, even if it closes the
    lists itself, gives lists of other sizes or none with the mark.
    """
    end = '],[{"metadata":{"utctime":"' + _MARK + '"}}]]}'
    lists = F.col(f"_json.{_MARK}")
    whole = (F.size(lists) == 2) & (F.size(F.get(lists, F.lit(0))) == 1)
    ended = F.get(F.get(lists, F.lit(1)), F.lit(0))["metadata"]["utctime"] == _MARK
    message = F.when(whole & ended, F.get(F.get(lists, F.lit(0)), F.lit(0)))
    enclosed = F.concat(F.lit('{"' + _MARK + '":[['), F.col("value"), F.lit(end))
    schema = enclosed_message(_MARK, message_text(header, pool, dict.fromkeys(["utctime", *metadata])))
    return raw.withColumn("_json", F.from_json(enclosed, schema, _JSON_OPTIONS)).withColumn(
        "_parsed", F.struct(message.alias("message"), F.col(f"_json.{CORRUPT_COLUMN}").alias(CORRUPT_COLUMN))
    )


def _unreadable(parsed: Column) -> Column:
    """Why a payload has nothing to read, as the start of a ``when`` chain."""
    m, text = parsed["message"], parsed[CORRUPT_COLUMN]
    # a member of another type than declared reads as null; the parser then keeps the text
    no_value = m["value"].isNull() & F.get_json_object(text, f"$.{_MARK}[0][0].value").isNull()
    return F.when(m.isNull(), F.lit(REASON_UNPARSEABLE)).when(no_value, F.lit(REASON_NO_VALUE))


def rejection_reason(parsed: Column, event_time: bool = True) -> Column:
    """Why a parsed record is unusable, or null when it is accepted."""
    m = parsed["message"]
    reason = _unreadable(parsed).when(
        F.exists(m["value"]["heap_info"], lambda e: not_a_number(e["utilization"])), F.lit(REASON_BAD_NUMBER)
    )
    if event_time:
        reason = reason.when(strict_long(m["metadata"]["ms"]).isNull(), F.lit(REASON_NO_EVENT_TIME))
    return reason


def records(
    raw: DataFrame,
    fields: Iterable[str] = ("event_ms",),
    pool_fields: Iterable[str] | None = ("name", "utilization"),
    event_time: bool = True,
    deduplicate: bool = True,
) -> DataFrame:
    """One row per record id with ``reason`` (null when accepted) and the asked fields.

    ``pools`` (when ``pool_fields`` is given) is the heap_info list reduced to
    those fields, null elements kept in place; it is null for rejected records
    and empty when the list is null, empty or missing. Elements with an
    oversized utilization are null too, unless ``oversized`` is asked for.
    ``deduplicate`` can be turned off where the source gives each record once,
    as a checkpointed Kafka stream does; no record id is then kept in state.
    """
    m = F.col("_parsed.message")
    reason = rejection_reason(F.col("_parsed"), event_time)
    payload = {name: _RECORD_FIELDS[name](m) for name in fields}
    if pool_fields is not None:
        pool_fields = tuple(pool_fields)
        heap = F.coalesce(m["value"]["heap_info"], F.array())
        payload["pools"] = F.when(
            reason.isNull(),
            F.transform(
                heap,
                lambda e: F.when(
                    e.isNotNull() & (F.lit("oversized" in pool_fields) | ~out_of_range(e["utilization"])),
                    F.struct(*[_POOL_FIELDS[f](e).alias(f) for f in pool_fields]),
                ),
            ),
        )
    members = {
        "header": [f for f in HEADER_FIELDS if f in payload],
        "pool": [f for f in POOL_FIELDS if f == "utilization" or f in (pool_fields or ())],
        "metadata": [f for f in METADATA_FIELDS if f in payload or f == "ms" and (event_time or "event_ms" in payload)],
    }
    parsed = parse_payload(raw, **members).select(
        *RECORD_ID, reason.alias("reason"), *[c.alias(n) for n, c in payload.items()]
    )
    # On a batch this plans as groupBy(id).agg(first(...)); on a stream it is a
    # stateful de-duplication keyed by record id.
    return parsed.dropDuplicates(list(RECORD_ID)) if deduplicate else parsed


def accepted(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("reason").isNull()).drop("reason")


def pool_elements(recs: DataFrame) -> DataFrame:
    """One row per non-null pool element of accepted records, with its 0-based pos.

    ``posexplode_outer`` keeps Catalyst from inferring a size filter that it
    would push back onto the JSON text.
    """
    exploded = recs.select(*[c for c in recs.columns if c != "pools"], F.posexplode_outer("pools").alias("pos", "_p"))
    return exploded.where(F.col("_p").isNotNull()).select(*[c for c in exploded.columns if c != "_p"], "_p.*")


def readings(
    raw: DataFrame,
    record_fields: Iterable[str] = (),
    pool_fields: Iterable[str] = (),
    event_time: bool = True,
    deduplicate: bool = True,
) -> DataFrame:
    """Keyed readings: one row per named pool element of an accepted record.

    Columns: the record id, pos, key (pool name exactly as sent: case, spaces
    and Unicode matter), v (utilization), ts (event time from metadata.ms, or
    broker time when event_time is False), then the extra record and pool
    fields asked for.
    """
    time_field = "event_ms" if event_time else "broker_ts"
    record_fields = tuple(record_fields)
    extra_pool = tuple(f for f in pool_fields if f not in ("name", "utilization"))
    rec = (time_field,) + tuple(f for f in record_fields if f != time_field)
    # Rejected records carry null pools and explode to nothing, so no filter
    # on the parsed columns is needed before the explode.
    recs = records(raw, rec, ("name", "utilization") + extra_pool, event_time, deduplicate)
    if record_fields and not deduplicate:
        # within the elements, as a filter on them would else be pushed back onto the JSON text
        pools = F.transform("pools", lambda e: F.when(e.isNotNull(), F.struct(e.alias("e"), *record_fields)))
        recs = recs.select(*RECORD_ID, "reason", time_field, F.posexplode_outer(pools).alias("pos", "_p"))
        elems = recs.where(F.col("_p").isNotNull()).select(
            *RECORD_ID, "pos", *{time_field}.difference(record_fields), "_p.e.*", *(f"_p.{c}" for c in record_fields)
        )
    else:
        elems = pool_elements(recs)
    return _keyed(elems, event_time, record_fields, extra_pool)


def readings_of(recs: DataFrame, record_fields: Iterable[str] = (), pool_fields: Iterable[str] = ()) -> DataFrame:
    """Keyed readings, by event time, of records that were parsed and stored before.

    Takes ``records`` with event_ms, ``record_fields`` and pools that hold name,
    utilization and ``pool_fields``.
    """
    return _keyed(pool_elements(recs), True, record_fields, pool_fields)


def _keyed(elems: DataFrame, event_time: bool, record_fields: Iterable[str], pool_fields: Iterable[str]) -> DataFrame:
    """Named pool elements in the form of readings."""
    elems = elems.where(F.col("name").isNotNull())
    ts = millis_to_ts(F.col("event_ms")) if event_time else F.col("broker_ts")
    return elems.select(
        *RECORD_ID,
        F.col("pos").cast("int").alias("pos"),
        F.col("name").alias("key"),
        F.col("utilization").alias("v"),
        ts.alias("ts"),
        *record_fields,
        *pool_fields,
    )


def rejects(raw: DataFrame, fields: Iterable[str] = (), deduplicate: bool = True) -> DataFrame:
    """Rejected records (pos null) and nameless pool elements (with pos), with reasons.

    One pass: accepted records explode into their elements and only the
    nameless ones are kept; rejected records (null pools) explode to a single
    row that carries the record's reason. No branch is read twice, so on a
    stream there is one de-duplication state, not two.
    """
    fields = tuple(fields)
    recs = records(raw, fields, ("name", "oversized"), event_time=True, deduplicate=deduplicate)
    exploded = recs.select(*RECORD_ID, "reason", *fields, F.posexplode_outer("pools").alias("pos", "_p"))
    whole = F.col("reason").isNotNull()
    nameless = F.col("_p").isNotNull() & F.col("_p.name").isNull()
    oversized = F.coalesce(F.col("_p.oversized"), F.lit(False))
    return exploded.where(whole | nameless | oversized).select(
        *RECORD_ID,
        F.when(~whole, F.col("pos")).cast("int").alias("pos"),
        F.coalesce(
            F.col("reason"), F.when(nameless, F.lit(REASON_NO_NAME)).otherwise(F.lit(REASON_BAD_NUMBER))
        ).alias("reason"),
        *fields,
    )


def replayed(held: DataFrame) -> DataFrame:
    """Wholly rejected records parsed again, with less asked of them.

    A utilization that is not a number now costs its own element only, and
    where ``metadata.ms`` is no integer the UTC clock text gives the event
    time, cut to milliseconds. Takes quarantined records; returns the record
    id, pos, key, v and ts of each reading won back, and, with a ``reason``
    instead, the records and elements that still fail.
    """
    m = F.col("_parsed.message")
    clock = F.timestamp_millis(F.unix_millis(clock_as_utc(m["metadata"]["utctime"])))
    ts = F.coalesce(millis_to_ts(strict_long(m["metadata"]["ms"])), clock)
    reason = _unreadable(F.col("_parsed")).when(ts.isNull(), F.lit(REASON_NO_EVENT_TIME))

    def element(e: Column) -> Column:
        bad = not_a_number(e["utilization"]) | out_of_range(e["utilization"])
        failed = F.when(e["name"].isNull(), F.lit(REASON_NO_NAME)).when(bad, F.lit(REASON_BAD_NUMBER))
        v = F.coalesce(lenient_long(e["utilization"]), F.lit(0))
        return F.when(e.isNotNull(), F.struct(e["name"].alias("key"), v.alias("v"), failed.alias("failed")))

    pools = F.when(reason.isNull(), F.transform(F.coalesce(m["value"]["heap_info"], F.array()), element))
    parsed = parse_payload(held).select(
        *RECORD_ID, "value", "broker_ts", ts.alias("ts"), reason.alias("whole"), pools.alias("pools")
    )
    each = parsed.select("*", F.posexplode_outer("pools").alias("pos", "_p"))
    return each.where(F.col("whole").isNotNull() | F.col("_p").isNotNull()).select(
        *RECORD_ID,
        F.col("pos").cast("int").alias("pos"),
        "_p.key",
        "_p.v",
        "ts",
        F.coalesce("whole", "_p.failed").alias("reason"),
        "value",
        "broker_ts",
    )
