import random
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand.functions.json_text import flatten, is_well_formed
from kickstand.functions.row_hash import ROW_TEXT_SQL, with_row_hash
from kickstand.functions.text import split_delimited
from kickstand.functions.times import micros_between, parse_time, week_of, whole_minutes
from kickstand.functions.uuids import time_uuid, uuid_time
from kickstand.runtime import create_small_df
from tests import brute_force
from tests.helpers import Event, make_event, make_events_df


def evaluate(spark, data_type, values, column_fn):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def random_strings(tokens, count, max_tokens):
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


def test_whole_minutes_rounds_to_seconds_then_truncates(spark):
    gaps_micros = [0, 59_499_999, 59_500_000, 899_499_999, 899_500_000, 959_499_999]
    assert evaluate(spark, "bigint", gaps_micros, whole_minutes) == [
        0,
        0,
        1,
        14,
        15,
        15,
    ]


def test_micros_between_ignores_dst_in_session_time_zone(spark):
    dst_rows = [(datetime(2024, 3, 31, 1, 30), datetime(2024, 3, 31, 2, 30))]
    df = create_small_df(spark, dst_rows, "a timestamp_ntz, b timestamp_ntz")
    assert df.select(micros_between("a", "b")).first()[0] == 3_600_000_000


def test_weeks_begin_on_monday(spark):
    timestamps = [datetime(2024, 4, 7, 23, 59), datetime(2024, 4, 8)]
    assert [
        week_start.day
        for week_start in evaluate(spark, "timestamp_ntz", timestamps, week_of)
    ] == [1, 8]


def test_parses_only_complete_valid_timestamps(spark):
    expected = {
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        "2024-04-01T10:00:00.25Z": datetime(2024, 4, 1, 10, 0, 0, 250_000),
        "0001-01-01 00:00:00": datetime.min,
        "2024-04-01 10:00:00\n": None,
        "2024-04-31 10:00:00": None,
        "2024-04-01 10:00": None,
        "٢٠٢٤-04-01 10:00:00": None,
        "1717000000000": None,
    }
    assert evaluate(spark, "string", expected, parse_time) == list(expected.values())


@pytest.mark.parametrize("separator", [";", "|", "\t"])
def test_split_delimited_matches_csv_module(spark, separator):
    lines = random_strings([separator, '"', '"', "a", " ", "\\", "🛴"], 3000, 12)
    lines.append('"' + 'x""' * 20_000)
    actual = evaluate(
        spark, "string", lines, lambda line: split_delimited(line, separator)
    )
    assert actual == [brute_force.split(line, separator) for line in lines]


def test_split_delimited_rejects_invalid_separator(spark):
    with pytest.raises(ValueError, match="cannot separate"):
        split_delimited(F.col("line"), "ab")


def test_is_well_formed_matches_json_module(spark):
    tokens = [
        "{",
        "}",
        "[",
        "]",
        "]",
        ",",
        '"a"',
        '"a":',
        "1",
        "{}",
        " ",
        "null",
        "'a'",
        '"',
    ]
    bodies = [
        prefix + suffix for suffix in random_strings(tokens, 4000, 5) for prefix in "{["
    ]
    expected = [brute_force.strict_json(body) is not None for body in bodies]
    assert sum(expected) > 100
    assert evaluate(spark, "string", bodies, is_well_formed) == expected


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    schema = "id int, a struct<b: int, c: struct<d: string>>, l array<int>"
    document = {"id": 1, "a": {"b": 2, "c": {"d": "x"}}, "l": [1]}
    df = create_small_df(spark, [(document,)], f"v struct<{schema}>")
    leaf_columns = flatten(F.col("v"), StructType.fromDDL(schema), separator=".")
    assert list(leaf_columns) == ["id", "a.b", "a.c.d", "l"]
    assert list(df.select(*leaf_columns.values()).first()) == [1, 2, "x", [1]]


def test_row_text_quotes_fields_only_when_needed(spark):
    timestamps = datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 9, 0, 0, 250_000)
    row = Event("A-1", "", None, "(d)", 'q"\\', "a b", *timestamps)
    assert make_events_df(spark, [row]).selectExpr(ROW_TEXT_SQL).first()[0] == (
        r'(A-1,"",,"(d)","(d)","q""\\","a b","2024-01-01 10:00:00","2024-01-01 09:00:00.25")'
    )


def test_row_hashes_match_python_reference(spark):
    names = [
        None,
        "",
        *random_strings(list(' \t\n\r\v\f,()"\\\xa0\x1c\x85aé🛴'), 500, 3),
    ]
    rows = [make_event(i / 8, name, zone=name) for i, name in enumerate(names)]
    rows += [
        make_event(0)._replace(created_at=ts) for ts in (datetime.min, datetime.max)
    ]
    hashed_rows = with_row_hash(make_events_df(spark, rows)).collect()
    assert [row.col_hash for row in hashed_rows] == [
        brute_force.row_hash(row) for row in rows
    ]


def test_time_uuids_are_valid_v1_and_preserve_timestamp_and_serial_bits(spark):
    ts = datetime(2024, 3, 31, 2, 30, 0, 123_456)
    serials = [0, *(1 << bit for bit in range(61))]
    df = create_small_df(
        spark, [(ts, serial) for serial in serials], "t timestamp_ntz, s bigint"
    )
    uuid_col = time_uuid(F.col("t"), F.col("s"))
    actual = df.select(uuid_col, uuid_time(uuid_col)).collect()
    assert len({uuid_str for uuid_str, _ in actual}) == len(serials)
    for uuid_str, decoded_ts in actual:
        parsed = uuid.UUID(uuid_str)
        assert (str(parsed), parsed.version, parsed.variant) == (
            uuid_str,
            1,
            uuid.RFC_4122,
        )
        assert (
            datetime(1582, 10, 15) + timedelta(microseconds=parsed.time // 10)
            == ts
            == decoded_ts
        )
