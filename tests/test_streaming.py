"""Streaming tests that send rows in two out-of-order batches, deleting each checkpoint commit.

Without the commit, Spark replays the micro-batch on restart, as it does after a crash. The result
must still match a single pass over all rows.
"""

import os
import random
from operator import attrgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casemart.operators.star import DIMENSIONS, StarSchema
from casemart.plans.merges import current_cases
from casemart.plans.stages import RAW_TABLE, TRUSTED_TABLE
from casemart.plans.star_store import open_star
from casemart.queries import streams
from casemart.sources.dataset import (
    read_published_star,
    read_table_stream,
    read_upload_archive,
)
from casemart.sources.folders import with_content
from casemart.sources.landing import WHOLE_FILE_SETTING, Landing
from casemart.sources.merge_table import MergeTable
from casemart.sources.tables import read_table
from casemart.streaming import ingestion, monitors, notifications, requests, watcher
from tests import odd_data
from tests.support import (
    assert_same_rows,
    run_reference_query,
    rows_of,
    session_with_settings,
    sort_rows,
    make_table_df,
)


def delete_checkpoint_commit(output_dir: str, batch_id: int) -> None:
    (commit,) = Path(output_dir).glob(f"_checkpoints/*/commits/{batch_id}")
    commit.unlink()
    commit.with_name(f".{batch_id}.crc").unlink()


class Feed:
    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark, self.data_dir = spark, data_dir
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")

    def run(self, start_query, *tables: str, then=lambda: None) -> None:
        for batch_id in (0, 1):
            for name in tables:
                self._deliver(name, batch_id)
            sources = [
                read_table_stream(self.spark, str(self.inbox), name) for name in tables
            ]
            start_query(*sources).awaitTermination()
            delete_checkpoint_commit(self.output, batch_id)
            start_query(*sources).awaitTermination()
            then()

    def assert_gives(self, actual_df, query_name: str) -> None:
        assert_same_rows(
            rows_of(actual_df), rows_of(run_reference_query(self.data_dir, query_name))
        )

    def table(self, num_buckets: int = 3) -> MergeTable:
        return MergeTable(self.spark, self.output, "table", num_buckets)

    def _deliver(self, table_name: str, batch_id: int) -> None:
        rows = pq.read_table(f"{self.data_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
        folder = self.inbox / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.take(shuffled_indices[batch_id::2]), folder / f"{batch_id}.parquet"
        )


@pytest.fixture
def feed(spark, odd_dir, tmp_path) -> Feed:
    return Feed(spark, odd_dir, tmp_path)


def test_request_log_records_each_delivery_exactly_once(spark, feed):
    feed.run(
        lambda events: notifications.dispatch_arrivals(events, feed.output),
        "arrival_events",
    )
    feed.assert_gives(
        read_table(spark, feed.output, notifications.REQUEST_LOG), "arrival_dispatch"
    )


def test_notification_parsing_tolerates_unusual_json_fields(spark):
    valid_payload = odd_data.payload(odd_data.make_s3_event_record("a.csv"))
    # Synthetic payloads: notifications with valid but unusual extra fields, and one nested too deeply.
    extra_fields = (
        '"x": 1, "x": 2',
        '"size": 1e999',
        '"size": ' + "9" * 80,
        '"s3": [[{"a": []}]]',
    )
    payloads = [
        valid_payload.replace('{"s3"', f'{{{field}, "s3"') for field in extra_fields
    ] + ["[" * 100_000]
    events = make_table_df(
        spark, "arrival_events", [(1, odd_data.START, text) for text in payloads]
    )
    outcomes = [
        row.outcome for row in rows_of(notifications.classify_notifications(events))
    ]
    assert outcomes == ["invalid"] + ["start"] * len(extra_fields)


def test_requests_are_deduplicated(spark, feed):
    feed.run(
        lambda events: notifications.request_once(events, feed.output), "arrival_events"
    )
    requests_df = read_table(spark, feed.output, notifications.REQUESTS_TABLE)
    feed.assert_gives(requests_df, "stream_arrival_dedup")


def test_triggers_match_uploads_regardless_of_arrival_order(feed):
    def start_query(uploads, events):
        return notifications.match_triggers(uploads, events, feed.table())

    feed.run(start_query, "landing_files", "arrival_events")
    feed.assert_gives(
        notifications.detect_missed_triggers(feed.table().read()),
        "stream_missed_triggers",
    )


def test_late_uploads_are_merged_into_bursts(feed):
    feed.run(
        lambda uploads: monitors.detect_upload_bursts(uploads, feed.table()),
        "landing_files",
    )
    feed.assert_gives(feed.table().read(), "stream_upload_bursts")


def test_dashboard_counts_recover_after_restart(spark, feed):
    dimensions = read_published_star(spark, feed.data_dir).dimensions
    feed.run(
        lambda fact: monitors.count_cases(StarSchema(fact, dimensions), feed.table()),
        "pub_fato",
    )
    feed.assert_gives(feed.table().read(), "stream_dashboard_counts")


def test_daily_quality_metrics_recover_after_restart(feed):
    feed.run(
        lambda raw_df: monitors.monitor_daily_quality(raw_df, feed.table()), "raw_cases"
    )
    feed.assert_gives(feed.table().read(), "stream_daily_quality")


def test_late_rows_do_not_overwrite_current_cases(spark, feed):
    cases = current_cases(spark, feed.output)
    feed.run(lambda raw_df: ingestion.upsert_current_cases(raw_df, cases), "raw_cases")
    feed.assert_gives(cases.read(), "stream_case_upsert")


def test_each_requested_upload_is_loaded_once_and_every_request_counted(spark, feed):
    def start_query(events):
        uploads = read_upload_archive(spark, feed.data_dir)
        return requests.load_on_notification(events, uploads, feed.output)

    feed.run(start_query, "arrival_events")
    columns = run_reference_query(feed.data_dir, "load_on_notification").column_names
    loads = requests.read_requested_loads(spark, feed.output).select(columns)
    feed.assert_gives(loads, "load_on_notification")


def test_each_file_is_appended_or_rejected_exactly_once(spark, feed):
    feed.run(
        lambda uploads: ingestion.append_to_trusted(uploads, feed.output),
        "landing_files",
    )
    trusted_df = read_table(spark, feed.output, TRUSTED_TABLE)
    feed.assert_gives(trusted_df.drop("unknown_fields"), "stream_trusted_append")
    assert trusted_df.where("unknown_fields['CANAL'] = 'loud'").count() > 0

    rejected_df = read_table(spark, feed.output, ingestion.REJECTED_UPLOADS_TABLE)
    rejected_df = rejected_df.select("upload_id", "verdict")
    verdicts = rows_of(run_reference_query(feed.data_dir, "csv_file_check"))
    assert rows_of(rejected_df) == [
        row[:2] for row in verdicts if row.verdict != "accepted"
    ]


def test_incremental_star_load_keeps_surrogate_keys_stable(spark, feed):
    snapshots = []

    def snapshot_dimensions():
        snapshots.append(
            list(map(rows_of, open_star(spark, feed.output).dimensions.values()))
        )

    feed.run(
        lambda raw_df: ingestion.grow_star(raw_df, feed.output),
        "raw_cases",
        then=snapshot_dimensions,
    )
    assert snapshots[0] != snapshots[1]
    for before, after in zip(*snapshots):
        assert set(before) <= set(after)
        assert (
            len({row[0] for row in after})
            == len({row[1:] for row in after})
            == len(after)
        )

    assert_star_schema_consistent(
        rows_of(open_star(spark, feed.output).keyed_cases()), feed.data_dir
    )


def test_streaming_star_append_preserves_all_rows(result_of, data_dir):
    assert_star_schema_consistent(
        result_of(streams.stream_star_append, data_dir), data_dir
    )


def assert_star_schema_consistent(cases: list[tuple], data_dir: str) -> None:
    """Assert that cases match the cleaned rows and surrogate keys map 1:1 to natural keys."""
    get_values = attrgetter(
        *(name for dim in DIMENSIONS for name in dim.natural), "assunto"
    )
    expected = rows_of(
        run_reference_query(data_dir, "timed_cases").drop_columns("_ingested_at")
    )
    assert sort_rows(map(get_values, cases)) == sort_rows(map(get_values, expected))
    for dim in DIMENSIONS:
        pairs = {
            (getattr(row, dim.key), attrgetter(*dim.natural)(row)) for row in cases
        }
        assert (
            len({key for key, _ in pairs})
            == len({member for _, member in pairs})
            == len(pairs)
        )
        assert all((key is None) == (member is None) for key, member in pairs)


def drop(landing_dir: Path, filename: str, text: str, day: int) -> None:
    """Write a synthetic landing file with its modification time `day` days after the epoch."""
    path = landing_dir / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(f"tipo_manifestacao\n{text}")
    os.utime(path, (86400 * day, 86400 * day))


def test_latest_valid_file_becomes_raw_snapshot(spark, tmp_path):
    landing = tmp_path / "landing"
    raw_dir = str(tmp_path / "raw")

    def ingest_and_read():
        ingestion.ingest_on_arrival(spark, str(landing), raw_dir).awaitTermination()
        raw_df = read_table(spark, raw_dir, RAW_TABLE)
        rows = rows_of(
            raw_df.select("tipo_manifestacao", "_source_file", "_ingested_at")
        )
        return rows, raw_df.inputFiles()

    drop(landing, "a.csv", "first", day=100)
    drop(landing, "a.json", "other suffix", day=200)
    first_snapshot = ingest_and_read()
    assert first_snapshot[0] == [("first", "a.csv", "1970-04-11T00:00:00+00:00")]

    drop(landing, "late.csv", "older", day=1)
    drop(landing, "broken.csv", '"never closed', day=300)
    assert ingest_and_read() == first_snapshot
    log = read_table(spark, raw_dir, ingestion.ARRIVAL_LOG)
    assert rows_of(log.select("object_key", "outcome", "records")) == [
        ("a.csv", "loaded", 1),
        ("broken.csv", "open_quote", None),
        ("late.csv", "superseded", 1),
    ]

    drop(landing, "sub [1]/b.csv", "second", day=101)
    assert ingest_and_read()[0] == [("second", "b.csv", "1970-04-12T00:00:00+00:00")]
    assert '"second": 1' in Path(raw_dir, "quality_report.json").read_text()


def test_watcher_treats_filenames_as_opaque_and_reloads_overwritten_files(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    raw_dir = str(tmp_path / "raw")
    names = ("upload~1~99999999999999999~in~x.csv", "_unit/.c.csv", "_unit/.c.csv")
    for day, name in enumerate(names, 1):
        drop(landing, name, f"day {day}", day)
        ingestion.ingest_on_arrival(spark, str(landing), raw_dir).awaitTermination()
        assert (
            read_table(spark, raw_dir, RAW_TABLE).first().tipo_manifestacao
            == f"day {day}"
        )

    extra_cols = ",".join(f"x{n}" for n in range(2001))
    (landing / "_b.csv").write_text(
        f"tipo_manifestacao,{extra_cols}\nwide,{extra_cols}"
    )
    ingestion.ingest_on_arrival(spark, str(landing), raw_dir).awaitTermination()
    assert rows_of(read_table(spark, raw_dir, RAW_TABLE).select("x2000")) == [
        ("x2000",)
    ]


def test_reuploaded_file_replaces_only_its_own_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    raw_dir = str(tmp_path / "raw")

    def mirror_and_read():
        ingestion.mirror_uploads(
            Landing(spark, str(landing)), raw_dir
        ).awaitTermination()
        df = ingestion.read_mirrored_records(spark, raw_dir)
        return rows_of(df.select("object_key", "tipo_manifestacao")), sorted(
            df.inputFiles()
        )

    for name in ("a.csv", "_x/a.csv", "emptied.csv", "broken.csv"):
        drop(landing, name, "one\ntwo" if name == "a.csv" else "old", day=5)
    assert len(mirror_and_read()[0]) == 5

    delete_checkpoint_commit(raw_dir, 0)
    drop(landing, "a.csv", "corrected", day=4)
    drop(landing, "emptied.csv", "", day=6)
    (landing / "broken.csv").write_bytes(b"")
    snapshot = mirror_and_read()
    assert snapshot[0] == [
        ("_x/a.csv", "old"),
        ("a.csv", "corrected"),
        ("broken.csv", "old"),
    ]
    assert mirror_and_read() == snapshot
    rejected_df = read_table(spark, raw_dir, ingestion.REJECTED_UPLOADS_TABLE).select(
        "object_key", "verdict"
    )
    assert rows_of(rejected_df) == [("broken.csv", "empty")]


def test_watcher_tolerates_file_overwritten_during_read(spark, tmp_path):
    landing, batch_contents = tmp_path / "landing", []
    drop(landing, "a.csv", "steady", day=1)
    drop(landing, "b.csv", "first", day=1)

    def process_batch(uploads, batch_id):
        drop(landing, "b.csv", "second", day=2)
        batch_contents.append(
            sorted(row.content.split()[1] for row in with_content(uploads).collect())
        )

    source = Landing(spark, str(landing))
    for batch_id in range(3):
        watcher.handle_new_uploads(
            source, str(tmp_path), "seen", batch_id, process_batch
        )
    assert batch_contents == [[b"steady"], [b"second"]]


def test_running_watcher_is_listed_in_active_streams_and_ingests_new_files(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    trusted_dir = str(tmp_path / "trusted")
    landing.mkdir()
    query = ingestion.append_to_trusted(
        Landing(spark, str(landing)), trusted_dir, "1 second"
    )
    try:
        assert query.id in [active.id for active in spark.streams.active]
        drop(tmp_path, "a.csv", "ELOGIO", day=1)
        (tmp_path / "a.csv").rename(landing / "a.csv")
        # The in-flight micro-batch may have listed the directory before the file arrived.
        target_batch_count = len(query.recentProgress) + 2
        while len(
            query.recentProgress
        ) < target_batch_count and not query.awaitTermination(0.2):
            pass
    finally:
        query.stop()
    assert (
        read_table(spark, trusted_dir, TRUSTED_TABLE).first().tipo_manifestacao
        == "Elogio"
    )


def test_watcher_ingests_large_and_old_files(spark, tmp_path):
    spark = session_with_settings(spark, {WHOLE_FILE_SETTING: 50})
    landing = tmp_path / "landing"
    trusted_dir = str(tmp_path / "trusted")
    for name, text, day in (("large.csv", "LARGE\n" * 20, 900), ("old.csv", "OLD", 1)):
        drop(landing, name, text, day)
        source = Landing(spark, str(landing))
        ingestion.append_to_trusted(source, trusted_dir).awaitTermination()
    case_types = read_table(spark, trusted_dir, TRUSTED_TABLE).select(
        "tipo_manifestacao"
    )
    assert rows_of(case_types) == sort_rows([("Large",)] * 20 + [("Old",)])
