"""Tests for the table store, batch folders and topics."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from skyledger.schemas import LONG, make_schema
from skyledger.sources import replay
from skyledger.sources import store as store_module
from skyledger.sources.files import FileSystem
from skyledger.sources.folders import BatchFolder
from skyledger.sources.store import TableStore, retry_on_conflict
from skyledger.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from skyledger.streaming.batches import with_numeric_seq
from tests.builders import make_df, utc_datetime, values

NUMBERS_SCHEMA = make_schema(n=LONG, required=("n",))
OUTGOING_SCHEMA = "poll_id long, vector_index int, icao24 string, payload binary"


def make_numbers_df(*numbers: int | None):
    return make_df(NUMBERS_SCHEMA, [(number,) for number in numbers])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path / "store"))
    with store.transaction() as txn:
        txn.create({"left": NUMBERS_SCHEMA, "right": NUMBERS_SCHEMA})
    return store


def test_multi_table_commit_is_atomic(spark, store):
    reader = TableStore(spark, store.location)
    with store.transaction() as txn:
        txn.replace("left", make_numbers_df(1))
        assert values(txn.read("left")) == [1] and values(reader.read("left")) == []
        txn.append("right", make_numbers_df(2))
    assert values(reader.read("left")) == [1] and values(reader.read("right")) == [2]


def test_null_key_aborts_transaction(store):
    with pytest.raises(
        PySparkException, match="right.n may not be null"
    ), store.transaction() as txn:
        txn.replace("left", make_numbers_df(1))
        txn.replace("right", make_numbers_df(2, None))
    assert values(store.read("left")) == []


def test_snapshot_is_isolated_from_later_commits(store):
    with store.transaction() as txn:
        txn.replace("left", make_numbers_df(1))
    snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.replace("left", txn.read("left").selectExpr("n + 1 AS n"))
    assert values(snapshot.read("left")) == [1] and values(store.read("left")) == [2]


def test_concurrent_write_fails_for_second_committer(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.marks["writer"] = "slower"
        with TableStore(spark, store.location).transaction() as fast_txn:
            fast_txn.marks["writer"] = "faster"
    assert store.snapshot().marks == {"writer": "faster"}


def test_retry_on_conflict_reads_latest_commit(spark, store):
    def increment_count() -> None:
        with store.transaction() as txn:
            if not txn.marks:
                with TableStore(spark, store.location).transaction() as concurrent_txn:
                    concurrent_txn.marks["count"] = 10
            txn.marks["count"] = txn.marks.get("count", 0) + 1

    retry_on_conflict(increment_count)
    assert store.snapshot().marks == {"count": 11}


def test_new_reader_finds_latest_commit(spark, store):
    for number in range(12):
        with store.transaction() as txn:
            txn.marks["number"] = number
        assert TableStore(spark, store.location).snapshot().marks == {"number": number}


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table middle"):
        store.read("middle")


def test_small_appends_are_compacted(store, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_MERGE", 2)
    for number in range(4):
        with store.transaction() as txn:
            txn.append("left", make_numbers_df(number))
    assert values(store.read("left")) == [0, 1, 2, 3]
    assert len(store.snapshot().parts("left")) == 2


def test_cleanup_removes_only_expired_folders_from_same_run(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "GRACE_S", 0)
    make_numbers_df(0).write.parquet(str(tmp_path / "given"))
    with store.transaction() as txn:
        txn.attach("left", str(tmp_path / "given"))
    written_paths = []
    for number in range(3):
        with store.transaction() as txn:
            txn.replace("left", make_numbers_df(number))
            written_paths.append(Path(txn.parts("left")["all"].removeprefix("file:")))
    assert [folder.exists() for folder in (tmp_path / "given", *written_paths)] == [
        True,
        False,
        True,
        True,
    ]


def test_discard_ignores_external_path(spark, tmp_path):
    FileSystem(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


def test_batch_append_is_idempotent_and_staged_files_are_hidden(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), NUMBERS_SCHEMA)
    make_numbers_df(9).write.parquet(folder.draft_path())
    assert values(folder.read()) == []
    for number, token in ((1, "first"), (1, "first"), (2, "second")):
        folder.append(make_numbers_df(number), token)
    assert values(folder.read()) == [1, 2]


def test_replay_scales_slice_count_with_input_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "ROWS_PER_TASK", 1)
    df = make_numbers_df(*reversed(range(40)))
    folder = BatchFolder(spark, str(tmp_path), NUMBERS_SCHEMA)
    replayer = replay.Replay(df, folder, replay.balanced_slice_number(df, "n"))
    assert replayer.waiting == [0, 1, 2, 3, 4]
    replayer.release(through=1)
    assert values(folder.read()) == list(range(16))


def test_folder_topic_assigns_seq_in_publish_order(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(
        make_df(
            OUTGOING_SCHEMA, [(7, 0, "a", b"3"), (5, 1, "a", b"2"), (5, 0, None, b"1")]
        ),
        "first",
    )
    topic.publish(make_df(OUTGOING_SCHEMA, []), "empty")
    topic.publish(make_df(OUTGOING_SCHEMA, [(6, 0, "a", b"4")]), "late")
    assert values(topic.folder.read(), "seq", "payload") == [
        (0, b"1"),
        (1, b"2"),
        (2, b"3"),
        (3, b"4"),
    ]


def test_kafka_topic_passes_options_to_connector(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "reports", {"maxOffsetsPerTrigger": "5"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "5",
    }
    with patch.object(DataStreamReader, "format") as source, patch.object(
        DataFrameWriter, "format"
    ) as sink:
        topic.subscribe("checkpoint")
        topic.publish(make_df(f"{OUTGOING_SCHEMA}, callsign string", []), "token")
    assert source.call_args.args == sink.call_args.args == ("kafka",)
    source().options.assert_called_once_with(
        **common_options, subscribe="reports", startingOffsets="latest"
    )
    sink().mode().options.assert_called_once_with(**common_options, topic="reports")


def test_kafka_records_preserve_order_per_aircraft():
    messages = [
        (poll_id, 0, icao24, str(poll_id).encode())
        for poll_id in (3, 1, 2)
        for icao24 in ("a", "000000", None)
    ]
    records = to_kafka_records(
        make_df(OUTGOING_SCHEMA, messages).selectExpr(
            "*", "'AB' || poll_id AS callsign"
        )
    ).collect()
    assert len(records) == len(messages)
    assert {record.key for record in records} == {
        None,
        "a",
        "000000 AB1",
        "000000 AB2",
        "000000 AB3",
    }
    assert [record.value for record in records if record.key == "a"] == [
        b"1",
        b"2",
        b"3",
    ]
    assert all(
        dict(record.headers) == {"poll_id": record.value, "vector_index": b"0"}
        for record in records
    )


def test_later_message_gets_higher_seq_across_skewed_partitions():
    records = [
        (1, 6, utc_datetime(189), b"4"),
        (0, 2**62, utc_datetime(9), b"1"),
        (1, 5, utc_datetime(189), b"3"),
    ]
    records += [(0, 2**62 + 1, utc_datetime(189), b"2")]
    messages_df = from_kafka_records(
        make_df(
            "partition int, offset long, timestamp timestamp, value binary", records
        )
    )
    assert values(with_numeric_seq(messages_df, 0), "seq", "payload") == [
        (0, b"1"),
        (1, b"2"),
        (2, b"3"),
        (3, b"4"),
    ]
    assert min(values(with_numeric_seq(messages_df, 1), "seq")) > 3
