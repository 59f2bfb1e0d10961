"""Tests for parsing and ingesting source files. Files written here, including malformed ones, are synthetic."""

import gzip
import json
from collections import defaultdict
from dataclasses import replace

import pytest

from kickstand.loads import queries
from kickstand.runtime import create_small_df
from kickstand.schema import EVENT_COLUMNS
from kickstand.sources import feeds
from kickstand.sources.datasets import Dataset, ResponseFiles, TextFiles
from kickstand.sources.lines import number_lines, read_text_blocks
from kickstand.sources.text_formats import Delimited
from tests import brute_force
from tests.helpers import time_at, as_multiset, make_event

HEADER = ";".join(EVENT_COLUMNS)


def to_csv_line(row):
    return ";".join(map(str, row))


@pytest.mark.parametrize(
    ("query", "by_hand"),
    [
        (queries.ingest_csv_files, brute_force.csv_events),
        (queries.ingest_fixed_width, brute_force.fixed_width_events),
        (queries.ingest_json_records, brute_force.track_batch_events),
        (queries.ingest_json_documents, brute_force.flat_documents),
        (queries.ingest_delimited_responses, brute_force.agency_events),
    ],
)
def test_ingest_matches_python_reference(spark, data_dir, query, by_hand):
    expected = as_multiset(by_hand(data_dir))
    assert expected
    assert as_multiset(query(spark, data_dir)) == expected


def test_every_line_is_either_loaded_or_quarantined(spark, odd_dir):
    lines = brute_force.read_file_lines(odd_dir, "csv_lines")
    assert as_multiset(
        queries.ingest_csv_with_quarantine(spark, odd_dir)
    ) == as_multiset(
        (
            (file_id, line_no, row, None, lines[file_id][line_no])
            if isinstance(row, str)
            else (file_id, line_no, "loaded", row[-1], None)
        )
        for file_id, line_results in brute_force.validate_csv_files(odd_dir).items()
        for line_no, row in line_results.items()
    )


def test_reports_load_status_and_first_error_per_file(spark, odd_dir):
    expected = []
    for file_id, line_results in brute_force.validate_csv_files(odd_dir).items():
        errors = [
            (row, line_no)
            for line_no, row in line_results.items()
            if isinstance(row, str)
        ]
        first_error = errors[0] if errors else (None, None)
        status = "refused" if errors else "loaded"
        expected.append((file_id, status, len(line_results), len(errors), *first_error))
    assert as_multiset(queries.csv_load_verdicts(spark, odd_dir)) == as_multiset(
        expected
    )


def test_sessionizes_csv_files(spark, odd_dir):
    sessions_by_key = defaultdict(list)
    for row in sorted(brute_force.csv_events(odd_dir), key=lambda row: row[7]):
        sessions = sessions_by_key[row[0] and row[0].lower(), row[3] and row[3].lower()]
        if not sessions or (row[7] - sessions[-1][-1][7]).total_seconds() >= 899.5:
            sessions.append([])
        sessions[-1].append(row)

    def summarize_session(rows):
        names = [row[5] or "" for row in rows]
        patterns = ("Ride Started", "Ride Done", "Rating Screen")
        booked = any(pattern in name for name in names for pattern in patterns)
        ride_count = sum("Ride Done" in name for name in names)
        return (
            rows[0][7],
            rows[-1][7],
            len(rows),
            len(set(rows)),
            ride_count,
            "NY"[booked],
        )

    assert as_multiset(queries.csv_files_to_sessions(spark, odd_dir)) == as_multiset(
        (*key, session_no, *summarize_session(rows))
        for key, sessions in sessions_by_key.items()
        for session_no, rows in enumerate(sessions)
    )


def test_line_numbering_handles_splits_line_endings_and_compression(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 2000)
    text = "".join(
        f"{line_no}\r\n" if line_no % 50 else "\n" for line_no in range(1, 3000)
    )
    (tmp_path / "large.txt").write_bytes(text.encode())
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(text.encode()))
    blocks_df = read_text_blocks(spark.read, str(tmp_path))
    assert blocks_df.select("block").distinct().count() > 3
    expected = [
        (line_no, str(line_no) if line_no % 50 else "") for line_no in range(1, 3000)
    ]
    assert as_multiset(number_lines(blocks_df).drop("delivery")) == as_multiset(
        expected * 2
    )


def test_invalid_responses_report_correct_rejection_reason(spark):
    batch = '"batch": [{"created_at": "2024-04-01 10:00:00", "received_at": "2024-04-01 10:00:01"}]'
    expected_reasons = {
        f'{batch}, "batch": "no"': "unusable_json",
        f'{batch}, "batch": {{}}': "unusable_json",
        f'{batch}, "batch": null': "unusable_json",
        f'"batch": "no", {batch}': None,
        f'{batch}, "deep": {"[" * 998}{"]" * 998}': None,
        f'{batch}, "deep": {"[" * 999}{"]" * 999}': "too_deep",
        f'{batch}, "deep": {"[" * 1100}{"]" * 1100}': "too_deep",
        f'"text": "{"[" * 1100}"': "unusable_json",
    }
    bodies = [(fields, f"{{{fields}}}") for fields in expected_reasons]
    bodies_df = create_small_df(spark, bodies, "delivery string, body string")
    records_df = feeds.TRACK_BATCH.parse_bodies(bodies_df)
    assert dict(records_df.select("delivery", "problem").collect()) == expected_reasons


def test_dropped_columns_are_resolved_per_file_header(spark, tmp_path):
    (tmp_path / "first.csv").write_text(
        f"note;{HEADER}\nx;{to_csv_line(make_event(0))}\n"
    )
    (tmp_path / "last.csv").write_text(
        f"{HEADER};note\n{to_csv_line(make_event(1))};x\n"
    )
    (tmp_path / "none.csv").write_text(f"{HEADER}\n{to_csv_line(make_event(2))}\n")
    records_df = Dataset(
        "csv", [TextFiles(str(tmp_path))], Delimited(";", ["note"])
    ).records(spark)
    actual_df = records_df.where("record_no IS NOT NULL").select(
        "problem", "created_at"
    )
    assert as_multiset(actual_df) == as_multiset(
        [(None, time_at(0)), (None, time_at(1)), ("bad_header", None)]
    )


def test_responses_can_be_read_from_files(spark, tmp_path):
    row = make_event(0)
    record = {"created_at": str(row.created_at), "received_at": str(row.received_at)}
    response = {"anonymous_id": "u", "batch": [record]}
    (tmp_path / "reply.json").write_text(json.dumps(response, indent=2))
    records_df = Dataset(
        "json", [ResponseFiles(str(tmp_path))], feeds.TRACK_BATCH
    ).records(spark)
    assert as_multiset(
        records_df.select("problem", "anonymous_id", "created_at")
    ) == as_multiset([(None, "u", time_at(0))])


@pytest.mark.parametrize(
    "feed",
    [
        feeds.fixed_width_deliveries,
        feeds.track_batches,
        feeds.track_documents,
        feeds.parquet_exports,
    ],
)
def test_dropping_unknown_column_raises(spark, odd_dir, feed):
    dataset = feed(odd_dir)
    with pytest.raises(ValueError, match="cannot drop"):
        replace(dataset, format=replace(dataset.format, drop_columns=["typo"])).records(
            spark
        )
