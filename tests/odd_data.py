"""Generate small edge-case input tables. All data, including malformed text, is synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from kickstand.schema import EVENT_COLUMNS
from tests.helpers import Event

START = datetime(2024, 3, 30, 21)
FUNNEL = (
    "Application Opened",
    "Vehicle Selected",
    "Ride Started - Successful",
    "Ride Done - Successful",
    "Rating Screen",
)
EVENT_NAMES = (
    *FUNNEL * 3,
    *("Map Viewed", "Application Opened", "No Vehicle Nearby", None) * 3,
    "Ride Started - Failed",
    "Ride Done - Successful ",
    "ride started - successful",
    "Rides Help",
    "Banner\nRating Screen",
    'Tip "Slow; Zone", (a\\b)',
    "Helmet 🛴",
    "NA",
    "",
)
ZONES = (
    "Arvelin",
    "Arvelin",
    "Arvelin",
    "Dörvik",
    "Jas Nol",
    "arvelin",
    "None",
    "",
    None,
)
PAUSES = (
    0,
    0,
    1e-6,
    1,
    2,
    5,
    30,
    59.5,
    120,
    299.5,
    899.499999,
    899.5,
    900,
    1800,
    7200,
    30_000,
)
PLACEHOLDER_ID = "00000000"


def _generate_events(rng, user, device, count, gaps=PAUSES, start=START):
    event_time = start + timedelta(seconds=rng.randrange(40_000))
    in_funnel = rng.random() < 0.3
    for i in range(count):
        event_time += timedelta(seconds=rng.choice(gaps))
        convert_case = rng.choice((str.upper, str.lower))
        delay = rng.choice((1, 1, 1, 2, 900, 3600, 3600.000001, 200_000, -20, -9000))
        yield Event(
            user and convert_case(user),
            rng.choice(ZONES),
            rng.choice(("7.1", "7.10", "", None)),
            device and convert_case(device),
            rng.choice(("Lumo", "Lumo", "Verdant", None)),
            FUNNEL[i % 5] if in_funnel else rng.choice(EVENT_NAMES),
            event_time + timedelta(seconds=delay),
            event_time,
        )


def _make_sequence_keys():
    chained_keys = [
        (f"chain{i // 2 * 7 % 13:02}", f"phone{(i + 1) // 2}") for i in range(24)
    ]
    incomplete_keys = [
        (None, None),
        (None, "phone3"),
        (None, "lost"),
        ("solo", None),
        ("", ""),
    ]
    return [
        *chained_keys,
        *incomplete_keys,
        ("same", "other"),
        ("other", "same"),
        ("ab", "c"),
        ("a", "bc"),
    ]


def _make_history(rng):
    rows = [
        row
        for key in _make_sequence_keys()
        for row in _generate_events(rng, *key, rng.randint(1, 30))
    ]
    rows += _generate_events(rng, PLACEHOLDER_ID, PLACEHOLDER_ID, 150, PAUSES[:11])
    rows += _generate_events(rng, PLACEHOLDER_ID, PLACEHOLDER_ID, 150, PAUSES[:-1])
    rows += [rows[-1]._replace(event_name="Ride Done - Successful")] * 60
    rows += _generate_events(rng, "stuck", "clock", 60, (0,))
    rows += _generate_events(rng, "old", "clock", 20, start=datetime(1969, 12, 31, 12))
    rows += rng.sample(rows, 40)
    rows += [_as_redelivered(row) for row in rng.sample(rows, 30)]
    rng.shuffle(rows)
    return rows


def _as_redelivered(row):
    user = row.anonymous_id and row.anonymous_id.swapcase()
    return row._replace(
        anonymous_id=user, received_at=row.received_at + timedelta(minutes=5)
    )


def _make_incoming_events(rng, history):
    rows = [
        row
        for key in _make_sequence_keys()[::2]
        for row in _generate_events(rng, *key, 10)
    ]
    rows += _generate_events(rng, PLACEHOLDER_ID, PLACEHOLDER_ID, 120, (700,))
    rows += rng.sample(history, 60)
    rows += [_as_redelivered(row) for row in rng.sample(history, 30)]
    rows += [row._replace(business_zoned="Brumsk") for row in rng.sample(history, 10)]
    rows += rng.sample(rows, 50) + [
        _as_redelivered(row) for row in rng.sample(rows, 20)
    ]
    rng.shuffle(rows)
    return rows


def _make_batches(incoming):
    rows = [(8 + i % 5, *row) for i, row in enumerate(incoming)]
    valid_event = incoming[0]
    return [
        *rows,
        (9, *valid_event._replace(created_at=None)),
        (9, *valid_event._replace(created_at=None)),
        (12, *valid_event._replace(business_zoned="Eight ch", received_at=None)),
        (12, *valid_event._replace(event_name="x" * 5000)),
        (13, *valid_event._replace(business_zoned="🛴" * 7)),
        (14, *[None] * 8),
    ]


def _to_text_fields(rng, row):
    format_timestamp = rng.choice((str, lambda ts: ts.isoformat() + "Z"))
    return [(text or "").replace("\n", " ") for text in row[:6]] + [
        format_timestamp(ts) for ts in row[6:]
    ]


def _to_delimited_line(fields, separator, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=separator, quoting=quoting, lineterminator=""
    ).writerow(fields)
    return buffer.getvalue()


def _number_lines(files):
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_csv_lines(rng, incoming):
    header = ";".join(EVENT_COLUMNS)
    timestamps = "2024-04-01 10:00:01;2024-04-01T10:00:00.5Z"
    plain_lines = [
        _to_delimited_line(_to_text_fields(rng, row), ";") for row in incoming[:120]
    ]
    quoted_lines = [
        _to_delimited_line(_to_text_fields(rng, row), ";", csv.QUOTE_ALL)
        for row in incoming[120:160]
    ]
    edge_case_lines = [
        f'NULL;"NA";7.10;none;"";a"b;{timestamps}',
        f'u; NA;#N/A;\\;"a\\";"x;""y""" z;{timestamps}',
        'u;z;v;d;o;e;2024-02-29 23:59:59.999999;"2024-04-01 10:00:00',
    ]
    invalid_lines = [
        header,
        " ",
        "u;z;v",
        f"u;z;v;d;o;e;{timestamps};",
        f'u;z;v;d;o;"never closed;{timestamps}',
        f"u;Eight ch;v;d;o;e;{timestamps}",
        "u;Eight ch;v;d;o;e;soon;n/a",
        *(
            f"u;z;v;d;o;e;2024-04-01 10:00:00;{ts}"
            for ts in (
                "2023-02-29 10:00:00",
                "2024-04-01 24:00:00",
                "2024-04-01 23:59:60",
                "0000-01-01 00:00:00",
                "2024-04-01 10:00:00.1234567",
                "2024-04-01 10:00:00+02:00",
                "2024-04-01 10:00:00 ",
                "2024-4-1 10:00:00",
                "2024-04-01",
            )
        ),
    ]
    files = [
        [header, *plain_lines, ""],
        ["HEADER", "", *quoted_lines],
        [header, *edge_case_lines],
        [header, *plain_lines[:9]],
    ]
    return _number_lines(
        [*files, [header], *([header, plain_lines[0], line] for line in invalid_lines)]
    )


def _to_fixed_width_line(fields):
    widths = (40, 12, 10, 40, 10, 56, 28, 28)
    return (
        "".join(f"\t{text}".ljust(width) for text, width in zip(fields, widths))
        + "F001"
    )


def _make_fixed_width_lines(rng, incoming):
    lines = [
        _to_fixed_width_line(_to_text_fields(rng, row)) for row in incoming[160:220]
    ]
    trimmed_line = lines[0][:-4].rstrip()
    complete_file = ["USER", *lines, "", trimmed_line]
    truncated_file = ["USER", lines[0], lines[1][:180]]
    return _number_lines([complete_file, truncated_file, ["USER"]])


def _make_context(row):
    return {
        "app": {"version": row.context_app_version},
        "device": {"id": row.context_device_id},
        "os": {"name": row.context_os_name},
    }


def _event_fields(row):
    return {
        "event_name": row.event_name,
        "business_zoned": row.business_zoned,
        "received_at": row.received_at.isoformat(),
        "created_at": str(row.created_at),
    }


def _generate_json_bodies(incoming):
    for start in range(220, 260, 4):
        rows = incoming[start : start + 4]
        batch = [
            {**_event_fields(row), "debug": {"queued": 3, "attempt": 1.5}}
            for row in rows
        ]
        body = {
            "batch": batch,
            "anonymous_id": rows[0].anonymous_id,
            "context": _make_context(rows[0]),
        }
        yield "track_batches", json.dumps(body, indent=start % 3 or None)
        documents = [
            {
                **_event_fields(row),
                "context": _make_context(row),
                "tags": ["a", None, "a", ""][:tag_count],
            }
            for tag_count, row in enumerate(rows, start=start % 8 // 4)
        ]
        yield "track_documents", json.dumps(documents, ensure_ascii=False)

    timestamps = (
        '"received_at": "2024-04-01 10:00:01", "created_at": "2024-04-01 10:00:00"'
    )
    valid_body = f'{{"anonymous_id": "u", "batch": [{{{timestamps}}}]}}'
    bodies = (
        f"{valid_body} \r\n\t",
        f" {valid_body}",
        f"{valid_body} x",
        f"{valid_body}]",
        f"{valid_body},{valid_body}",
        f"{valid_body}{valid_body}",
        f"[{valid_body}]",
        f"[{valid_body}, null]",
        f"[{valid_body}, 1]",
        f'[{valid_body}, ""]',
        f"[[{valid_body}]]",
        f"[{valid_body},]",
        valid_body[:-1],
        valid_body.replace('"', "'"),
        valid_body.replace('"u"', '"tab\there"'),
        valid_body.replace('"u"', '"bad \\x escape"'),
        valid_body.replace("{", '{"n": NaN, ', 1),
        valid_body.replace("{", '{"n": 01, ', 1),
        valid_body.replace(
            "{", '{"anonymous_id": "first", "batch": 7, "ok": true, ', 1
        ),
        valid_body.replace("{", '{"context": "flat", "Anonymous_ID": "case", ', 1),
        valid_body.replace(
            "{", '{"context": {"app": [1], "os": {"name": "Lumo"}}, ', 1
        ),
        valid_body.replace(
            "[{", '[{"debug": "verbose", "deep": [[{"hidden": 1}], {"seen": {}}], '
        ),
        f'{{"batch": {{{timestamps}}}}}',
        f'{{"batch": [{{{timestamps}}}, null]}}',
        f'{{"batch": [{{{timestamps}}}, {{"created_at": "2024-04-01 10:00:00"}}]}}',
        '{"batch": []}',
        '{"error": {"code": 429}}',
        "[]",
        "{}",
    )
    for body in bodies:
        yield "track_batches", body
        yield "track_documents", body


def _generate_text_bodies(rng, incoming):
    text_rows = [_to_text_fields(rng, row) for row in incoming[260:290]]
    for row_no_index, note_index in ((0, 9), (4, 0), (8, 3)):
        lines = [[*EVENT_COLUMNS], *map(list, rng.sample(text_rows, 8))]
        for column_index, column_name in (
            (row_no_index, "row_no"),
            (note_index, "agency_note"),
        ):
            for line_index, fields in enumerate(lines):
                fields.insert(column_index, "a, b" if line_index else column_name)
        body = "\r\n".join(_to_delimited_line(fields, ",") for fields in lines)
        yield "agency_csv", f"\n{body}\n\n"
    yield "agency_csv", body.replace("agency_note", "Agency_Note")
    yield "agency_csv", body.replace("event_name", "row_no")
    yield "agency_csv", body.replace("row_no", '"row_no"')
    yield "agency_csv", f"{body},extra"
    lines = [_to_fixed_width_line(fields) for fields in text_rows]
    yield "legacy_fixed", "\r\n".join(["USER", *lines, ""])
    yield "legacy_fixed", "\n".join(["", *lines[:2]])
    yield "legacy_fixed", "\n".join(["[USER]", *lines[:2]])
    yield "legacy_fixed", "\n".join(["USER", lines[0], " "])
    yield "status_page", "all up"


def _generate_responses(rng, incoming):
    feeds = ("track_batches", "track_documents", "agency_csv", "legacy_fixed")
    errors = [
        (feed, body)
        for feed in feeds
        for body in (None, "", "<html>\n</html>", '{"e": 1}')
    ]
    responses = [
        *_generate_json_bodies(incoming),
        *_generate_text_bodies(rng, incoming),
        *errors,
    ]
    return [(response_id, *response) for response_id, response in enumerate(responses)]


def _generate_requests():
    user_ids = ("CHAIN01", "chain01", "chain07", None, "", "nobody", " solo")
    requests = [(user, kind) for user in user_ids for kind in ("erase", "lookup")]
    requests += [
        (PLACEHOLDER_ID, "lookup"),
        ("stuck", "lookup"),
        ("same", "Erase"),
        ("a", "LOOKUP"),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _generate_clicks(rng):
    event_time = START
    for _ in range(200):
        event_time += timedelta(
            seconds=rng.choice((0, 60, 5000, 21_599.499999, 21_599.5))
        )
        yield (
            rng.choice((event_time, event_time, event_time, None)),
            rng.choice((1, 1, 1, 2, None)),
            rng.choice(("view", "view", "repurchased", "Purchase", None)),
        )


def write_edge_case_tables(output_dir, seed=0):
    rng = random.Random(seed)
    history = _make_history(rng)
    incoming = _make_incoming_events(rng, history)
    line_columns = ("file_id", "line_no", "line")
    tables = {
        "mobile_events": (EVENT_COLUMNS, history),
        "event_batches": (("batch_id", *EVENT_COLUMNS), _make_batches(incoming)),
        "csv_lines": (line_columns, _make_csv_lines(rng, incoming)),
        "fixed_lines": (line_columns, _make_fixed_width_lines(rng, incoming)),
        "api_responses": (
            ("response_id", "dataset_name", "body"),
            _generate_responses(rng, incoming),
        ),
        "user_requests": (("request_id", "anonymous_id", "kind"), _generate_requests()),
        "events": (("ts", "user_id", "event_type"), _generate_clicks(rng)),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows]
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")
