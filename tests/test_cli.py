"""End-to-end CLI tests, from argument parsing to output tables."""

import json
import uuid

import pytest

from skyledger.cli import build_parser, main
from skyledger.schemas import API_POLLS, TOPIC_MESSAGES
from skyledger.sources.folders import BatchFolder
from skyledger.sources.landing import land_snapshots
from skyledger.sources.store import TableStore
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.producer import POLL_LOG
from tests.builders import (
    make_aircraft,
    make_df,
    message,
    make_poll,
    make_report,
    reports,
    make_status,
    make_track,
    values,
    to_state_vector,
    warehouse,
)


def run(command_line: str, **env: str) -> int:
    return main(command_line.split(), env)


@pytest.fixture
def subscription(spark, tmp_path) -> str:
    """Create a small topic and return the CLI options to consume it once from the earliest offset."""
    rows = [*make_track(0, 200, 400), make_report(9, "b", 9000)]
    BatchFolder(spark, f"{tmp_path}/topic", TOPIC_MESSAGES).append(
        make_df(TOPIC_MESSAGES, map(message, rows)), "first"
    )
    return f"--topic-folder {tmp_path}/topic --checkpoint {tmp_path}/checkpoint --start earliest --once"


def test_config_precedence_is_cli_then_env_then_defaults():
    argv = "produce landing log --checkpoint progress".split()
    defaults = build_parser({}).parse_args(argv)
    assert (defaults.box, defaults.interval, defaults.kafka_topic) == (
        [45.8, 47.8, 5.9, 10.5],
        180,
        "flight_raw_data",
    )
    parser = build_parser(
        {"BOX_MAX_LAT": "50", "POLL_INTERVAL": "60", "KAFKA_TOPIC": "other"}
    )
    overridden = parser.parse_args([*argv, "--interval", "5"])
    assert (overridden.box, overridden.interval, overridden.kafka_topic) == (
        [45.8, 50, 5.9, 10.5],
        5,
        "other",
    )


def test_streaming_command_requires_topic(tmp_path):
    with pytest.raises(SystemExit, match="--topic-folder"):
        run(f"process {tmp_path}/tables --checkpoint {tmp_path}/checkpoint")


def test_track_loads_landed_polls_into_live_view(spark, tmp_path):
    vectors = [
        to_state_vector(make_report(1)),
        to_state_vector(make_report(2, "north", latitude=49.0)),
        to_state_vector(make_report(3, "far", latitude=60.0)),
    ]
    land_snapshots(
        make_df(API_POLLS, [make_poll(1, vectors), make_poll(2, None, 429)]),
        f"{tmp_path}/landing",
    )
    stream_options = (
        f"--topic-folder {tmp_path}/topic --checkpoint {tmp_path}/checkpoint --once"
    )
    run(
        f"track {tmp_path}/landing {tmp_path}/tables {stream_options}", BOX_MAX_LAT="50"
    )
    run(f"show {tmp_path}/tables --output {tmp_path}/view --format json")

    view_rows = [
        json.loads(line)
        for path in tmp_path.glob("view/*.json")
        for line in path.read_text().splitlines()
    ]
    assert {row["transponder_hex"]: row["velocity_kmh"] for row in view_rows} == {
        "a1": 360,
        "north": 360,
    }
    poll_log_df = BatchFolder(spark, f"{tmp_path}/tables/poll_log", POLL_LOG).read()
    assert values(poll_log_df, "outcome", "published") == [
        ("ok", 2),
        ("rate_limited", 0),
    ]


def test_producer_publishes_no_duplicates_after_crash(spark, tmp_path):
    land_snapshots(
        make_df(
            API_POLLS, [make_poll(1, [to_state_vector(make_report(1, latitude=60.0))])]
        ),
        f"{tmp_path}/landing",
    )
    stream_options = f"--topic-folder {tmp_path}/topic --checkpoint {tmp_path}/checkpoint --once --everywhere"
    for _ in range(2):
        run(f"produce {tmp_path}/landing {tmp_path}/log {stream_options}")
        assert values(
            FolderTopic(spark, f"{tmp_path}/topic").folder.read(),
            "poll_id",
            "vector_index",
        ) == [(1, 0)]
        # Delete the checkpoint's commit files to simulate a crash, so the next run replays the micro-batch.
        for commit_file in tmp_path.glob("checkpoint/commits/*"):
            commit_file.unlink()


@pytest.mark.parametrize("history_job", ["backfill", "extend-routes"])
def test_archives_recorded_topic_and_builds_flight_history(
    history_job, spark, tmp_path, subscription
):
    tables_path = f"{tmp_path}/tables"
    archive_path = f"{tmp_path}/archive"
    run(f"record {tmp_path}/messages {subscription}")
    run(f"archive {archive_path} {tmp_path}/messages")
    run(f"init {tables_path}")
    for command in ("register", "update-status", history_job):
        run(f"{command} {tables_path} {archive_path}")
    run(f"end-flights {tables_path} --as-of 9100 --timeout 99")
    run(f"export-routes {tables_path} {tmp_path}/routes")

    assert values(
        TableStore(spark, tables_path).read("flight_sessions"), "unix_seconds(end_time)"
    ) == [400, 9000]
    assert values(spark.read.json(f"{tmp_path}/routes"), "route.ts") == [
        [0, 400],
        [9000],
    ]
    assert run(f"check {tables_path}") == 0


@pytest.mark.parametrize("load", ["restore", "merge"])
def test_loaded_dump_passes_integrity_check_after_deletions(
    load, spark, tmp_path, odd_dataset
):
    run(f"init {tmp_path}")
    run(f"{load} {tmp_path} {odd_dataset}")
    assert not TableStore(spark, str(tmp_path)).read("flight_sessions").isEmpty()
    run(f"delete-aircraft {tmp_path} {odd_dataset}/aircraft_deletions.parquet")
    assert run(f"check {tmp_path}") == 0


def test_check_exits_nonzero_on_foreign_key_violation(tmp_path, capsys):
    warehouse(tmp_path, live_status=[make_status(4711)])
    assert run(f"check {tmp_path}") == 1
    assert "4711" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "result", "rows"),
    [
        ("process", "live_status", 2),
        ("process-history", "flight_sessions", 2),
        ("watch-flights", "flights", 2),
        ("watch-positions", "", 4),
        ("watch-silence", "alerts", 1),
        ("watch-crossings {data}/watch_boxes.parquet", "events", 4),
        ("watch-windows {data}/watch_boxes.parquet", "traffic_windows", 14),
        ("watch-countries {warehouse}", "country_traffic", 2),
    ],
)
def test_each_consumer_writes_expected_row_count(
    command, result, rows, spark, tmp_path, subscription, odd_dataset
):
    command_line = command.format(
        data=odd_dataset, warehouse=warehouse(tmp_path / "dim").location
    )
    run(f"{command_line} {tmp_path}/out {subscription}")
    snapshot = TableStore(spark, f"{tmp_path}/out").snapshot()
    reader = spark.read.option("recursiveFileLookup", True)
    assert (
        snapshot.read(result)
        if snapshot.tables
        else reader.parquet(f"{tmp_path}/out/{result}")
    ).count() == rows


def test_named_query_prints_results(odd_dataset, capsys):
    run(f"query poll_health {odd_dataset} --rows 1")
    assert "availability_24h" in capsys.readouterr().out
