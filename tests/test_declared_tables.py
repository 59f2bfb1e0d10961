"""Test loading a non-event table with a declared schema. All data, valid or not, is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from kickstand.runtime import create_small_df
from kickstand.sources.datasets import Dataset, ParquetFiles, ResponseFiles, TextFiles
from kickstand.sources.json_formats import JsonDocuments, JsonRecords
from kickstand.sources.records import is_valid, select_record_values
from kickstand.sources.text_formats import FixedWidth
from kickstand.sources.typed_rows import TypedRows
from tests.helpers import as_multiset

COLUMNS = "id int NOT NULL, home_city varchar(7), price decimal(6, 2), bought date"
SCOOTERS = [(1, "Dörvik", Decimal("499.90"), date(2024, 2, 29)), (2, None, None, None)]


def read_valid_values(spark, source, data_format):
    records_df = Dataset("scooters", [source], data_format).records(spark)
    return as_multiset(select_record_values(records_df.where(is_valid())))


def test_parses_fixed_width_text_without_header(spark, tmp_path):
    (tmp_path / "fleet.txt").write_text(
        "1 Dörvik 499.902024-02-29\n2\n", encoding="utf-8"
    )
    positions = {"id": (0, 2), "city": (2, 9), "price": (9, 15), "bought": (15, 25)}
    data_format = FixedWidth(positions, header_lines=0, columns=COLUMNS)
    assert read_valid_values(
        spark, TextFiles(str(tmp_path)), data_format
    ) == as_multiset(SCOOTERS)


def test_nested_json_is_flattened_and_matched_by_name(spark, tmp_path):
    record_schema = (
        "bought string, price string, id long, home struct<city: string, dock: int>"
    )
    scooter = {
        "id": 1,
        "home": {"city": "Dörvik", "dock": 4},
        "price": 499.9,
        "bought": "2024-02-29",
    }
    (tmp_path / "list.json").write_text(json.dumps([scooter, {"id": 2}]))
    (tmp_path / "paged.json").write_text(
        json.dumps({"page": {"items": [scooter, {"id": 2}]}})
    )
    source = ResponseFiles(str(tmp_path))
    options = {"drop_columns": ["home_dock"]}

    documents_format = JsonDocuments(record_schema, columns=COLUMNS, **options)
    assert read_valid_values(spark, source, documents_format) == as_multiset(SCOOTERS)
    page_schema = f"page struct<items: array<struct<{record_schema}>>>"
    records_format = JsonRecords(page_schema, "page.items", columns=COLUMNS, **options)
    assert read_valid_values(spark, source, records_format) == as_multiset(SCOOTERS)


def test_record_path_traverses_nested_arrays(spark, tmp_path):
    docks = [
        {"scooters": [{"id": 1}, {"id": 2}]},
        {"scooters": []},
        {"scooters": [{"id": 3}]},
    ]
    (tmp_path / "whole.json").write_text(json.dumps({"city": "Dörvik", "docks": docks}))
    (tmp_path / "patchy.json").write_text(
        json.dumps({"city": "Arvelin", "docks": [*docks, {}]})
    )
    schema = "city string, docks array<struct<scooters: array<struct<id: int>>>>"
    records_format = JsonRecords(
        schema, "docks.scooters", ["city"], columns="id int, city string"
    )
    actual = read_valid_values(spark, ResponseFiles(str(tmp_path)), records_format)
    assert actual == as_multiset((scooter_id, "Dörvik") for scooter_id in (1, 2, 3))


def test_typed_rows_are_converted_by_position(spark, tmp_path):
    schema = "`a.b` bigint, c string, d double, e date"
    export_dir = str(tmp_path / "export")
    rows = [
        (1, "Dörvik", 499.9, date(2024, 2, 29)),
        (2, "", None, None),
        (2**40, "", None, None),
    ]
    create_small_df(spark, rows, schema).write.parquet(export_dir)
    actual = read_valid_values(
        spark, ParquetFiles(export_dir, schema), TypedRows(columns=COLUMNS)
    )
    assert actual == as_multiset(SCOOTERS)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [(COLUMNS, "do not fit"), ("problem string", "for themselves")],
)
def test_rejects_invalid_schema_declaration(spark, columns, complaint):
    lines_df = create_small_df(
        spark, [], "delivery string, line_no bigint, line string"
    )
    with pytest.raises(ValueError, match=complaint):
        FixedWidth({"id": (0, 2)}, columns=columns).parse_lines(lines_df)
