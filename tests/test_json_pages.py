"""Tests for parsing records from nested JSON arrays. All responses, including malformed ones, are synthetic."""

import json
from decimal import Decimal

import pytest
from kickstand.runtime import create_small_df
from kickstand.sources.json_formats import JsonRecords
from kickstand.sources.records import select_record_values
from tests.helpers import as_multiset

BODIES_SCHEMA = "delivery string, body string"
EVENT_TIMESTAMPS = {
    "created_at": "2024-04-01 10:00:00",
    "received_at": "2024-04-01T10:00:01Z",
}


def make_bodies_df(spark, *payloads):
    rows = [(str(i), json.dumps(payload)) for i, payload in enumerate(payloads)]
    return create_small_df(spark, rows, BODIES_SCHEMA)


def make_event(name, **overrides):
    return {"event_name": name, **EVENT_TIMESTAMPS, **overrides}


def test_preserves_decimal_precision(spark):
    fare = "12345678901234567890.0123456789"
    bodies_df = create_small_df(
        spark, [("1", f'{{"rides": [{{"fare": {fare}}}]}}')], BODIES_SCHEMA
    )
    column_ddl = "fare decimal(38, 10)"
    reader = JsonRecords(
        f"rides array<struct<{column_ddl}>>", "rides", columns=column_ddl
    )
    assert reader.parse_bodies(bodies_df).first().fare == Decimal(fare)


CITIES_SCHEMA = (
    "id int, data struct<cities array<struct<id int, "
    "docks array<array<struct<id int, scooters array<struct<id int>>>>>>>>"
)
SCOOTERS_PATH = "data.cities.docks.scooters"


def test_extracts_fields_from_every_nesting_level(spark):
    docks = [
        [{"id": 3, "scooters": [{"id": 4}, {"id": 5}]}],
        [{"scooters": [{"id": 6}]}],
    ]
    body = {
        "id": 1,
        "data": {"cities": [{"id": 2, "docks": docks}, {"id": 9, "docks": []}]},
    }
    envelope = {"page": "id", "city": "data.cities.id", "dock": "data.cities.docks.id"}
    reader = JsonRecords(
        CITIES_SCHEMA,
        SCOOTERS_PATH,
        envelope,
        columns="page int, city int, dock int, id int",
    )
    actual_df = select_record_values(reader.parse_bodies(make_bodies_df(spark, body)))
    assert as_multiset(actual_df) == as_multiset(
        [(1, 2, 3, 4), (1, 2, 3, 5), (1, 2, None, 6)]
    )


@pytest.mark.parametrize(
    ("path", "envelope", "complaint"),
    [
        (SCOOTERS_PATH, ["id", "data.cities.id"], "give them names"),
        ("data", [], "does not end at a list"),
    ],
)
def test_rejects_ambiguous_envelope_or_non_array_path(spark, path, envelope, complaint):
    with pytest.raises(ValueError, match=complaint):
        JsonRecords(CITIES_SCHEMA, path, envelope).parse_bodies(make_bodies_df(spark))
