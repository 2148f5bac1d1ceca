"""Tests for reading and writing files, messages and database tables."""

import json
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.execution import materialize, new_scratch_path
from shoptrail.sources import json_lines, messages, versioned
from shoptrail.sources.database import Database
from shoptrail.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
    open_topic,
)
from shoptrail.sources.versioned import BatchTable, MergedTable
from tests.support import timestamp_at, make_df, collect_sorted_rows

EVENT_FIELDS_JSON = '"aid": 2, "ts": 3, "type": "clicks"'

# Synthetic messages, most deliberately malformed, mapped to the expected session ID (None if invalid).
SESSION_ID_BY_MESSAGE = {
    f'{{"session_id": 1, {EVENT_FIELDS_JSON}}}': 1,
    f' {{ {EVENT_FIELDS_JSON} ,\n"session" : -1 }} ': -1,
    f'{{"session_id": null, "session": 9223372036854775807, {EVENT_FIELDS_JSON}}}': 2
    ** 63
    - 1,
    f'{{"session_id": 1, "session": "other", "closed": 5, "malformed": "no", {EVENT_FIELDS_JSON}}}': 1,
    f'{{"session_id": "1", "session": 1, {EVENT_FIELDS_JSON}}}': None,
    f'{{"session": 9223372036854775808, {EVENT_FIELDS_JSON}}}': None,
    f'{{"session": 1.0, {EVENT_FIELDS_JSON}}}': None,
    f'{{"session": 1e0, {EVENT_FIELDS_JSON}}}': None,
    f'{{"session": 01, {EVENT_FIELDS_JSON}}}': None,
    f'{{"Session": 1, {EVENT_FIELDS_JSON}}}': None,
    f'{{"session": 1, {EVENT_FIELDS_JSON}': None,
    f'{{"session": 1, {EVENT_FIELDS_JSON}}}}}': None,
    f'{{"session": 1, {EVENT_FIELDS_JSON}}} {{}}': None,
    f'{{"session": 1, {EVENT_FIELDS_JSON}}},{{}}': None,
    f'{{"session": 1, {EVENT_FIELDS_JSON}}},"x":1': None,
    f'{{"session": 1, {EVENT_FIELDS_JSON}}},"closed":true}} junk': None,
    f'{{"session": 1, {EVENT_FIELDS_JSON}}}],"x":[1': None,
    f'{{"session": 1, {EVENT_FIELDS_JSON}}}]}} junk': None,
    f'{{}}],"parts":[{{"session": 1, {EVENT_FIELDS_JSON}}}': None,
    f'{{"session": 1, {EVENT_FIELDS_JSON}, "extra": NaN}}': None,
    f'[{{"session": 1, {EVENT_FIELDS_JSON}}}]': None,
    '{"session": 1, "aid": 2, "ts": 3, "type": 4}': None,
    '{"session": 1, "aid": 2, "ts": 3, "type": ["clicks"]}': None,
    "{'session': 1, 'aid': 2, 'ts': 3, 'type': 'clicks'}": None,
    "": None,
    None: None,
}


def test_decode_events_requires_strict_json_objects_matching_schema(spark):
    rows = [
        (msg_id, None, value, timestamp_at(0))
        for msg_id, value in enumerate(SESSION_ID_BY_MESSAGE)
    ]
    decoded_df = messages.decode_events(make_df(spark, rows, schemas.MESSAGES_SCHEMA))
    expected = [
        (
            (msg_id, True, session, 2, 3, "clicks")
            if session
            else (msg_id, False, *[None] * 4)
        )
        for msg_id, session in enumerate(SESSION_ID_BY_MESSAGE.values())
    ]
    assert (
        collect_sorted_rows(decoded_df.drop("msg_key", "value", "arrived_at"))
        == expected
    )


def test_publish_round_trips_events_and_is_idempotent_per_batch(spark, tmp_path):
    rows = [(2**62 + 1, 0, -1, 'a "b"\n\\ 点击 🛒'), (-4, 2**63 - 1, 0, "")]
    events_df = make_df(
        spark, rows, "session_id BIGINT, aid BIGINT, ts BIGINT, type STRING"
    )
    topic = FolderTopic(str(tmp_path))
    encoded_df = messages.encode_messages(
        events_df, "session_id", *events_df.columns, origin=("ts", "aid")
    )
    for batch_id in (0, 1, 1):
        topic.publish(encoded_df, batch_id)
    received = collect_sorted_rows(messages.valid_events(topic.read(spark)))
    assert sorted(row[2:] for row in received) == sorted(rows * 2)
    assert len({row[0] for row in received}) == 4


def test_from_kafka_records_assigns_unique_increasing_ids(spark):
    records = [
        (b"7", "é".encode(), partition, offset, timestamp_at(0))
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    assert collect_sorted_rows(from_kafka_records(make_df(spark, records, schema))) == [
        (msg_id, "7", "é", timestamp_at(0)) for msg_id in (0, 1, 65536, 65537)
    ]


def test_open_topic_parses_uris():
    # The broker hostnames are placeholders.
    topic = open_topic("kafka://one:9092,two:9092/user-events?startingOffsets=earliest")
    assert topic == KafkaTopic(
        "one:9092,two:9092", "user-events", {"startingOffsets": "earliest"}
    )
    assert open_topic("hdfs:///topics/events") == FolderTopic("hdfs:///topics/events")


def test_keeps_last_line_per_session_across_files_and_splits(
    spark, tmp_path, configured
):
    configured("spark.sql.files.maxPartitionBytes", 300)
    for filename, aids in (("a.jsonl", range(20)), ("b.jsonl", range(20, 100))):
        lines = (json.dumps({"session": aid % 2, "predictions": [aid]}) for aid in aids)
        (tmp_path / filename).write_text("\n".join(lines))
    parsed_df = json_lines.parse_predictions(
        json_lines.read_lines(spark, str(tmp_path))
    )
    assert collect_sorted_rows(
        json_lines.last_line_per_session(parsed_df, "predictions")
    ) == [
        (0, [98]),
        (1, [99]),
    ]


def test_batch_table_supports_append_and_upsert_semantics(spark, tmp_path):
    table = BatchTable(str(tmp_path))
    for batch_id, rows in {
        2: [(1, "a"), (1, "b"), (2, "c")],
        9: [],
        10: [(1, "d")],
    }.items():
        table.write(make_df(spark, rows, "key INT, value STRING"), batch_id)
    assert table.read(spark).count() == 4
    latest_df = versioned.latest_revisions(spark.read.parquet(table.path), ["key"])
    assert collect_sorted_rows(latest_df) == [(1, "d"), (2, "c")]


def test_merged_table_scans_bounded_number_of_directories(spark, tmp_path):
    table = MergedTable.upserted(str(tmp_path / "table"), "key")
    for batch_id in (*range(49), 48, 49):
        table.write(
            spark.sql(
                f"SELECT {batch_id if batch_id < 5 else batch_id % 2} AS key, {batch_id} AS value"
            ),
            batch_id,
        )
    assert collect_sorted_rows(table.read(spark)) == [
        (0, 48),
        (1, 49),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert collect_sorted_rows(table.read(spark, up_to=47))[:2] == [(0, 46), (1, 47)]
    for max_batch_id, expected_dir_count in ((49, 3), (47, versioned.FOLD_EVERY + 1)):
        assert (
            len(
                {
                    file.rpartition("/")[0]
                    for file in table.read(spark, max_batch_id).inputFiles()
                }
            )
            == expected_dir_count
        )


def test_parse_sessions_rejects_fields_after_closing_brace(spark):
    # Synthetic input, deliberately malformed.
    lines_df = make_df(spark, [(1, '{"session":1},"events":[]')], schemas.LINES_SCHEMA)
    assert json_lines.parse_sessions(lines_df).isEmpty()


def test_kafka_records_are_ordered_per_key_with_deduplication_ids(spark):
    df = make_df(
        spark,
        [(7, timestamp_at(9 - n // 2), n) for n in range(6)],
        "id INT, arrived_at TIMESTAMP, msg_id INT",
    )
    records = to_kafka_records(
        messages.encode_messages(df.repartition(3), "id", "id")
    ).collect()
    assert [record.headers[0].value for record in records] == [
        b"4",
        b"5",
        b"2",
        b"3",
        b"0",
        b"1",
    ]


def test_database_reads_externally_created_table_with_native_types(spark):
    database = Database.resolve(spark, zone="Asia/Tokyo", native_timestamps=True)
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        database.url
    ).createStatement()
    statement.execute(
        "CREATE TABLE log (id INT, note VARCHAR(9), aids VARCHAR(20), seen TIMESTAMP)"
    )
    statement.execute(
        "INSERT INTO log VALUES (1, '', '[2,null,2]', '2025-04-21 09:00:00.000001'), "
        "(2, NULL, '[]', NULL)"
    )
    schema = StructType.fromDDL(
        "id BIGINT, note STRING, aids ARRAY<BIGINT>, seen TIMESTAMP"
    )
    expected = [(1, "", [2, None, 2], timestamp_at(0.001)), (2, None, [], None)]
    assert (
        collect_sorted_rows(database.read(spark, "log", schema, split_on="id"))
        == expected
    )
    database.write(database.read(spark, "log", schema), "copy")
    assert dict(spark.read.jdbc(database.url, "copy").dtypes)["seen"] == "timestamp"
    assert collect_sorted_rows(database.read(spark, "copy", schema)) == expected


def test_database_round_trips_values_across_dst_transition(spark):
    start_time = datetime(2025, 11, 2, 4, 30, 0, 1, tzinfo=UTC)
    rows = [
        (
            start_time + timedelta(hours=hour),
            2**62 + hour,
            "点击",
            [hour, None],
            0.1,
            True,
        )
        for hour in range(4)
    ]
    schema = "seen_at TIMESTAMP, id BIGINT, label STRING, aids ARRAY<BIGINT>, rate DOUBLE, hit BOOLEAN"
    df = make_df(spark, [*rows, (None,) * 6], schema)
    database = Database.resolve(spark)
    for _ in range(2):
        database.write(df, "results")
    assert collect_sorted_rows(
        database.read(spark, "results", df.schema)
    ) == collect_sorted_rows(df)
    database.write(df, "results", mode="append")
    partitioned_df = database.read(spark, "results", df.schema, split_on="seen_at")
    assert partitioned_df.rdd.getNumPartitions() == database.max_connections
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(df.union(df))


def test_retried_micro_batch_inserts_only_missing_rows(spark):
    database = Database.resolve(spark)
    df = make_df(spark, [(1, None), (2, "b")], "id INT, note STRING")
    for batch_id, batch_df in ((0, df), (1, df.filter("id = 1")), (1, df)):
        database.append_batch(batch_df, "alerts", batch_id)
    assert collect_sorted_rows(
        database.read(spark, "alerts", df.schema)
    ) == collect_sorted_rows(df.union(df))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "probe")
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.resolve(mock_spark)
