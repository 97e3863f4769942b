"""Parsing, acceptance and flattening of message text, on rows built here.

All payloads below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from memtier.operators import messages

MS = 1704067200000


def topic_rows(spark, payloads):
    rows = [
        ("t", 0, i, None, p, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, broker_ts timestamp")


def H(*elements, ms=MS):
    return '{"value":{"heap_info":[' + ",".join(elements) + ']},"metadata":{"ms":' + str(ms) + "}}"


def test_lenient_utilization(spark):
    raw = topic_rows(
        spark,
        [
            H('{"name":"a","utilization":5}'),
            H('{"name":"a"}'),
            H('{"name":"a","utilization":null}'),
            H('{"name":"a","utilization":"38"}'),
            H('{"name":"a","utilization":38.9}'),
            H('{"name":"a","utilization":-3.7}'),
            H('{"name":"a","utilization":5,"peak":9}'),
            H('{"name":"a","utilization":9223372036854775807}'),
        ],
    )
    got = {r.kafka_offset: r.v for r in messages.readings(raw).collect()}
    assert got == {0: 5, 1: 0, 2: 0, 3: 38, 4: 38, 5: -3, 6: 5, 7: 9223372036854775807}


def test_reasons_and_positions(spark):
    raw = topic_rows(
        spark,
        [
            H(),
            '{"value":{}, "metadata":{"ms":1}}',
            '{"value":{"heap_info":null},"metadata":{"ms":1}}',
            H("null", '{"utilization":1}', '{"name":"b","utilization":2}'),
            H('{"name":"a","utilization":"high"}'),
            "{}",
            '{"value":',
            "",
            None,
            "[1,2]",
            '{"value":{"heap_info":[]}}',
            '{"value":{"heap_info":[]},"metadata":{"ms":1.5}}',
        ],
    )
    rej = {(r.kafka_offset, r.pos): r.reason for r in messages.rejects(raw).collect()}
    assert rej == {
        (3, 1): "no_name",
        (4, None): "bad_number",
        (5, None): "no_value",
        (6, None): "unparseable",
        (7, None): "unparseable",
        (8, None): "unparseable",
        (9, None): "unparseable",
        (10, None): "no_event_time",
        (11, None): "no_event_time",
    }
    got = [(r.kafka_offset, r.pos, r.key, r.v) for r in messages.readings(raw).collect()]
    assert got == [(3, 2, "b", 2)]


def test_only_whole_objects_with_integer_times_are_accepted(spark):
    rest = '"value":{"heap_info":[{"name":"a","utilization":1}]},"metadata":{"ms":1}}'
    raw = topic_rows(
        spark,
        [
            "{" + rest + " x",
            "{" + rest + "}",
            "{" + rest + ' {"b":1}',
            ' \n{"header":3,' + rest + "\n",
            '{"value":5,"metadata":{"ms":1}}',
            H('{"name":"a"}', ms='"5"'),
            H('{"name":"a"}', ms="1e3"),
            H('{"name":"a"}', ms="9" * 30),
            '{"value":null,"metadata":{"ms":1}}',
            '{"value":{"heap_info":[]},"metadata":[1]}',
            "null",
        ],
    )
    assert {r.kafka_offset: r.reason for r in messages.rejects(raw).collect()} == {
        **dict.fromkeys((0, 1, 2, 10), "unparseable"), **dict.fromkeys((5, 6, 7, 9), "no_event_time"), 8: "no_value"
    }
    assert [(r.kafka_offset, r.key) for r in messages.readings(raw).collect()] == [(3, "a")]


def test_text_that_is_not_json_is_rejected(spark):
    good = H('{"name":"a","utilization":1}')
    lists = good.replace('"metadata"', '"seen":[[1],"x",{"b":[]}],"more":[],"metadata"')
    raw = topic_rows(
        spark,
        [
            good.replace('"', "'"),
            good + ',"x":1',
            good + "," + good,
            good + '],"x":[1',
            good + ']],"lists":[[' + good,
            good + "],[]] and more",
            good.replace(":1}", ":NaN}"),
            good.replace('"value"', "value"),
            good.replace(":1}", ":01}"),
            "/* note */" + good,
            "[" + good + "]",
            lists,
        ],
    )
    assert {r.kafka_offset: r.reason for r in messages.rejects(raw).collect()} == dict.fromkeys(range(11), "unparseable")
    assert [r.kafka_offset for r in messages.readings(raw).collect()] == [11]


def test_fractions_are_cut_and_never_rounded(spark):
    texts = {
        '"38.99999999999999999999"': 38, '"-0.99999999999999999999"': 0, '".99999999999999999999"': 0, '" -7.5 "': -7, '"12."': 12,
        '"9223372036854775807.9"': 9223372036854775807, "1.5e1": 15, "-3e0": -3,
    }
    raw = topic_rows(spark, [H('{"name":"a","utilization":' + text + "}") for text in texts])
    assert [r.v for r in messages.readings(raw).orderBy("kafka_offset").collect()] == list(texts.values())


def test_copies_count_once_and_retries_count_again(spark):
    p = H('{"name":"a","utilization":10}')
    rows = [("t", 0, 1, None, p, None), ("t", 0, 1, None, p, None), ("t", 0, 2, None, p, None)]
    raw = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, broker_ts timestamp")
    assert sorted(r.kafka_offset for r in messages.readings(raw).collect()) == [1, 2]


def test_one_json_parse_per_message(spark):
    raw = topic_rows(spark, [H('{"name":"a","utilization":1}')])
    plans = [
        messages.readings(raw),
        messages.rejects(raw),
        messages.accepted(messages.records(raw, ("event_ms", "sensor_id"), None)),
    ]
    for df in plans:
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_members_not_in_use_are_not_parsed(spark):
    found = messages.readings(topic_rows(spark, [H('{"name":"a","utilization":5,"allocated":"x"}')]))
    assert [(r.key, r.v) for r in found.collect()] == [("a", 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "utilization" in plan and "allocated" not in plan and "sensor_id" not in plan
