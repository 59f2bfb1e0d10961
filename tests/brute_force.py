"""Pure Python reference readers for the deliveries, built on standard library parsers."""

import csv
import hashlib
import json
import re
from collections import defaultdict
from datetime import datetime

from kickstand.functions.text import MISSING_TOKENS
from tests.helpers import input_rows

LIMITS = (36, 7, 6, 36, 7, 51)
OFFSETS = (0, 40, 52, 62, 102, 112, 168, 196, 224)


def row_hash(row):
    def serialize(value):
        if isinstance(value, datetime):
            value = value.isoformat(" ", "microseconds").rstrip("0").rstrip(".")
        if value is None or (value and not set(value) & set(' \t\n\r\v\f,()"\\')):
            return value or ""
        return (
            '"' + "".join(char * 2 if char in '"\\' else char for char in value) + '"'
        )

    text = ",".join(map(serialize, (*row[:4], *row[3:])))
    return hashlib.md5(f"({text})".encode()).hexdigest()


def split(line, separator):
    return next(csv.reader([line], delimiter=separator))


def validate_fields(fields, missing=MISSING_TOKENS):
    """Return the parsed event with its row hash, or the rejection reason if it is invalid."""
    if len(fields) != 8:
        return "field_count"
    *texts, received_at, created_at = (
        None if field in missing else field for field in fields
    )
    if None in (received_at, created_at):
        return "missing_time"
    timestamps = []
    for raw_time in (received_at, created_at):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?Z?", raw_time, re.ASCII
        ):
            return "bad_time"
        whole, _, fraction = raw_time.removesuffix("Z").partition(".")
        try:
            timestamps.append(
                datetime(*map(int, re.split(r"\D", whole)), int(fraction.ljust(6, "0")))
            )
        except ValueError:
            return "bad_time"
    if any(len(text or "") > limit for text, limit in zip(texts, LIMITS)):
        return "too_long"
    return (*texts, *timestamps, row_hash((*texts, *timestamps)))


def accepted_events(deliveries):
    """Return the events from deliveries that contain no invalid records."""
    return [
        row
        for results in deliveries
        if not any(isinstance(row, str) for row in results)
        for row in results
    ]


def read_file_lines(data_dir, table):
    """Return each file's data lines, keyed by line number."""
    lines_by_file = defaultdict(dict)
    for file_id, line_no, line in sorted(input_rows(data_dir, table)):
        lines_by_file[file_id].update({line_no: line} if line_no > 1 and line else {})
    return lines_by_file


def read_bodies(data_dir, feed):
    responses = input_rows(data_dir, "api_responses")
    return {
        response_id: body
        for response_id, name, body in responses
        if name == feed and body
    }


def read_text_bodies(data_dir, feed):
    texts = (
        body for body in read_bodies(data_dir, feed).values() if body[0] not in "{["
    )
    return [re.split("\r?\n", text) for text in texts]


def strict_json(body):
    """Parse a body as a JSON object or array, returning None if it is neither."""
    try:
        return (
            json.loads(body, parse_constant=int) if body and body[0] in "{[" else None
        )
    except ValueError:
        return None


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def json_fields(envelope, record):
    return [
        get_nested(envelope, "anonymous_id"),
        get_nested(record, "business_zoned"),
        get_nested(envelope, "context", "app", "version"),
        get_nested(envelope, "context", "device", "id"),
        get_nested(envelope, "context", "os", "name"),
        *(
            get_nested(record, key)
            for key in ("event_name", "received_at", "created_at")
        ),
    ]


def validate_csv_files(data_dir):
    return {
        file_id: {
            line_no: validate_fields(split(line, ";"))
            for line_no, line in lines.items()
        }
        for file_id, lines in read_file_lines(data_dir, "csv_lines").items()
    }


def csv_events(data_dir):
    return accepted_events(
        results.values() for results in validate_csv_files(data_dir).values()
    )


def fixed_width_events(data_dir):
    deliveries = [
        lines.values() for lines in read_file_lines(data_dir, "fixed_lines").values()
    ]
    deliveries += [lines[1:] for lines in read_text_bodies(data_dir, "legacy_fixed")]
    spans = list(zip(OFFSETS, OFFSETS[1:]))
    return accepted_events(
        [
            validate_fields([line[start:end].strip(" \t") for start, end in spans])
            for line in lines
            if line
        ]
        for lines in deliveries
    )


def agency_events(data_dir):
    deliveries = []
    for lines in read_text_bodies(data_dir, "agency_csv"):
        header, *rows = [split(line, ",") for line in lines if line]
        dropped_columns = {"row_no", "agency_note"}
        if dropped_columns <= set(header) and all(
            len(row) == 10 for row in (header, *rows)
        ):
            column_indices = [
                i for i, name in enumerate(header) if name not in dropped_columns
            ]
            deliveries.append(
                [validate_fields([row[i] for i in column_indices]) for row in rows]
            )
    return accepted_events(deliveries)


def track_batch_events(data_dir):
    envelopes = map(strict_json, read_bodies(data_dir, "track_batches").values())
    return accepted_events(
        [
            validate_fields(json_fields(envelope, record), missing=("",))
            for record in envelope["batch"]
        ]
        for envelope in envelopes
        if isinstance(get_nested(envelope, "batch"), list)
    )


def flat_documents(data_dir):
    for response_id, body in read_bodies(data_dir, "track_documents").items():
        payload = strict_json(body)
        documents = payload if isinstance(payload, list) else [payload]
        if all(isinstance(document, dict) for document in documents):
            for index, document in enumerate(documents):
                fields = (field or None for field in json_fields(document, document))
                yield response_id, index, *fields, document.get("tags")
