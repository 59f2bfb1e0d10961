"""Tests for data quality audits that cannot be expressed in SQL, using Python reference implementations."""

from collections import defaultdict

from kickstand.functions.text import MISSING_TOKENS
from kickstand.quality import queries
from kickstand.quality.json_paths import list_json_paths
from kickstand.runtime import create_small_df
from kickstand.schema import EVENT_COLUMNS
from kickstand.sources.inputs import RESPONSES_SCHEMA
from tests import brute_force
from tests.helpers import as_multiset, input_rows

JSON_TYPES = {
    "str": "string",
    "int": "number",
    "float": "number",
    "bool": "boolean",
    "NoneType": "null",
    "dict": "object",
    "list": "list",
}


def count_occurrences(occurrences):
    return as_multiset(
        (*key, len(source_ids), len(set(source_ids)))
        for key, source_ids in occurrences.items()
    )


def test_null_tokens_are_counted_per_column(spark, data_dir):
    occurrences = defaultdict(list)
    for file_id, lines in brute_force.read_file_lines(data_dir, "csv_lines").items():
        for fields in (brute_force.split(line, ";") for line in lines.values()):
            for column, field in zip(EVENT_COLUMNS, fields):
                if len(fields) == 8 and field in MISSING_TOKENS:
                    occurrences[column, field].append(file_id)
    assert as_multiset(queries.null_token_audit(spark, data_dir)) == count_occurrences(
        occurrences
    )


def iter_json_keys(value, path=None):
    for item in value if isinstance(value, list) else [value]:
        if isinstance(item, dict):
            prefix = (
                ""
                if path is None
                else path + ("[]." if isinstance(value, list) else ".")
            )
            for key, child in item.items():
                yield prefix + key, JSON_TYPES[type(child).__name__]
                yield from iter_json_keys(child, prefix + key)


def test_json_paths_are_found_at_any_depth(spark, data_dir):
    occurrences = defaultdict(list)
    for response_id, feed, body in input_rows(data_dir, "api_responses"):
        for path, json_type in iter_json_keys(brute_force.strict_json(body)):
            occurrences[feed, path, json_type].append(response_id)
    assert as_multiset(
        queries.json_path_inventory(spark, data_dir)
    ) == count_occurrences(occurrences)


def test_deeply_nested_json_is_parsed_unless_malformed(spark):
    nested_array = "[" * 100_000 + "1" + "]" * 100_000
    valid_body = f'{{"deep": {nested_array}, "a": [{{"]NaN\\"": null}}, {{"b": {{}}, "b": true}}]}} '
    # Synthetic malformed variants of the valid body.
    malformed_bodies = [valid_body[:-2], valid_body + "]", valid_body + "[]"]
    malformed_bodies += [
        valid_body.replace("1", bad_value) for bad_value in ("NaN", "1,", "-[]")
    ]
    responses = [
        (i, "feed", body) for i, body in enumerate([valid_body, *malformed_bodies])
    ]
    actual_df = list_json_paths(create_small_df(spark, responses, RESPONSES_SCHEMA))
    expected_paths = {
        "deep": "list",
        "a": "list",
        'a[].]NaN"': "null",
        "a[].b": "boolean",
    }
    assert as_multiset(actual_df) == as_multiset(
        ("feed", *path, 1, 1) for path in expected_paths.items()
    )
