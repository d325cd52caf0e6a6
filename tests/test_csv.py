"""Compare CSV parsing with Python's `csv` module. The malformed files are synthetic test data."""

import csv
import io
import os
import random
import tracemalloc

import pytest
from pyspark.sql.functions import col, transform

from casemart.functions.csv_text import unquote
from casemart.sources.csv_blocks import record_ranges
from casemart.sources.csv_reader import read_csv
from casemart.sources.csv_uploads import RejectedUploadError, check_uploads
from casemart.sources.folders import list_files, with_content
from casemart.sources.landing import WHOLE_FILE_SETTING, Landing, restore_landing
from tests import odd_data
from tests.support import HEADER, rows_of, session_with_settings, make_table_df, utc

READABLE_OUTCOMES = ("accepted", "open_quote", "long_record")


def parse_with_python_csv(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def classify_with_python_csv(content: bytes) -> tuple[str, list[list[str]]]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "bad_encoding", []
    records = parse_with_python_csv(text)
    if not records:
        return "empty", []
    if "tipo_manifestacao" not in records[0]:
        return "no_type", []
    if len(parse_with_python_csv(text + "\nend")) == len(records):
        return "open_quote", records
    return (
        "long_record" if max(map(len, records)) > len(records[0]) else "accepted"
    ), records


def assert_matches_python_csv(checked, contents: dict[str, bytes]) -> None:
    expected = {
        key: classify_with_python_csv(content) for key, content in contents.items()
    }
    verdicts = rows_of(checked.uploads.select("object_key", "verdict"))
    assert verdicts == sorted((key, verdict) for key, (verdict, _) in expected.items())
    records = checked.where(col("verdict").isin(*READABLE_OUTCOMES)).records(
        with_header=True
    )
    unquoted = records.select("object_key", "record_no", transform("fields", unquote))
    assert rows_of(unquoted) == sorted(
        (key, n, record)
        for key, (_, parsed) in expected.items()
        for n, record in enumerate(parsed)
    )


def archive(spark, contents: dict[str, bytes]):
    rows = [
        (n, "in", key, odd_data.START, contents[key]) for n, key in enumerate(contents)
    ]
    return make_table_df(spark, "landing_files", rows)


def test_parsing_random_files_matches_python_csv(spark):
    rng = random.Random(5)
    files = odd_data.CSV_FILES + [odd_data.random_csv(rng) for _ in range(3000)]
    contents = {f"{n}.csv": content for n, content in enumerate(files)}
    assert_matches_python_csv(check_uploads(archive(spark, contents)), contents)


def test_long_fields_and_many_records_do_not_overflow_stack(spark):
    quoted = '"' + 'a""\n' * 30_000 + '"'
    contents = {"long.csv": (f"{HEADER}\n{quoted},b\n" + 'a,"b"\n' * 50_000).encode()}
    assert_matches_python_csv(check_uploads(archive(spark, contents)), contents)


@pytest.mark.parametrize("block_bytes", [3, 40])
def test_block_reads_match_python_csv(spark, tmp_path, block_bytes):
    spark = session_with_settings(spark, {WHOLE_FILE_SETTING: 2})
    rng = random.Random(block_bytes)
    files = odd_data.CSV_FILES[1:] + [odd_data.random_csv(rng, 150) for _ in range(40)]
    contents = {f"lote {n} 100%+é.csv": content for n, content in enumerate(files)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    checked = check_uploads(Landing(spark, str(tmp_path)).uploads(), block_bytes)
    assert checked.pieces.count() > 2 * len(files)
    assert_matches_python_csv(checked, contents)


def test_file_with_unclosed_quote_is_validated_in_bounded_blocks(spark, tmp_path):
    spark = session_with_settings(spark, {WHOLE_FILE_SETTING: 2})
    text = f'{HEADER}\na,"b\nc"\nd,"e\n' + 'never ""closed""\n' * 3000
    contents = {
        "open.csv": text.encode(),
        "and_latin1.csv": f"{text}é".encode("latin-1"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    uploads = Landing(spark, str(tmp_path)).uploads()
    assert (
        max(row.stop - row.start for row in rows_of(record_ranges(uploads, 500, 50)))
        < 600
    )
    verdicts = check_uploads(uploads, 500).uploads.select("object_key", "verdict")
    assert rows_of(verdicts) == [
        ("and_latin1.csv", "bad_encoding"),
        ("open.csv", "open_quote"),
    ]


def test_large_directory_tree_is_listed_on_executors(spark, tmp_path):
    names = sorted(
        f"_{a}/.{b}/{c}.csv" for a in range(3) for b in range(3) for c in range(2)
    )
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    listing = list_files(spark, str(tmp_path), ".csv", listed_directly=5)
    assert [row.content.decode() for row in rows_of(with_content(listing))] == names

    (tmp_path / names[0]).write_text("another text")
    with pytest.raises(Exception, match="changed while it was being loaded"):
        with_content(listing).collect()


def test_listing_large_flat_directory_uses_bounded_driver_memory(spark, tmp_path):
    names = sorted(f"{number}.csv" for number in range(25_000))
    for name in [*names, "other.json"]:
        (tmp_path / name).touch()
    # Warm up first so that module imports are excluded from the memory measurement.
    list_files(spark, str(tmp_path / names[0]), ".csv")
    tracemalloc.start()
    try:
        listing = list_files(spark, str(tmp_path), ".csv", listed_directly=5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(row.path.rpartition("/")[2] for row in listing.collect()) == names
    assert peak_bytes < 1 << 20


def test_large_archived_uploads_are_read_in_blocks(spark):
    spark = session_with_settings(spark, {WHOLE_FILE_SETTING: 100})
    contents = {f"{n}.csv": content for n, content in enumerate(odd_data.CSV_FILES)}
    checked = check_uploads(archive(spark, contents), block_bytes=30)
    assert checked.pieces.count() > len(contents)
    assert_matches_python_csv(checked, contents)


def test_restore_landing_recreates_archived_uploads(spark, tmp_path):
    uploads = odd_data.landing_files(random.Random(1))
    archive_df = make_table_df(spark, "landing_files", uploads)
    landing = restore_landing(archive_df, str(tmp_path / "landing [1] é"))
    restored_df = with_content(landing.uploads()).select(archive_df.columns)
    assert rows_of(restored_df) == [
        upload for upload in uploads if upload[2].endswith(".csv")
    ]


def test_landing_file_is_identified_by_path_and_modification_time(spark, tmp_path):
    (tmp_path / "unit 1").mkdir()
    (tmp_path / "notes.json").write_text("{}")
    csv_path = tmp_path / "unit 1" / "a+b 100%.csv"
    modified_at = utc("2026-01-02T03:04:05")
    csv_path.write_text(HEADER)
    os.utime(csv_path, (modified_at.timestamp(), modified_at.timestamp()))
    uploads = (
        Landing(spark, str(tmp_path)).uploads().select("object_key", "uploaded_at")
    )
    assert rows_of(uploads) == [("unit 1/a+b 100%.csv", modified_at)]


def test_read_csv_infers_schema_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "tipo_manifestacao,anonimo,nota,prazo\nElogio,TRUE,7,+3\n"
    )
    (tmp_path / "b.csv").write_text("nota,tipo_manifestacao,prazo\n.5,Elogio,NA\n")
    typed_df = read_csv(spark, str(tmp_path), infer_types=True).select(
        "anonimo", "nota", "prazo"
    )
    assert [dtype for _, dtype in typed_df.dtypes] == ["boolean", "double", "bigint"]
    assert rows_of(typed_df) == [(None, 0.5, None), (True, 7.0, 3)]

    (tmp_path / "c.csv").write_text("tipo_manifestacao\nElogio,surplus\n")
    with pytest.raises(RejectedUploadError, match="c.csv"):
        read_csv(spark, str(tmp_path))
