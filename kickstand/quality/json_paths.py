"""Key path discovery for JSON feeds, used to define schemas and detect schema drift."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.json_text import looks_like_json
from kickstand.runtime import repartition_small_input

Batches = Iterator[pa.RecordBatch]

_PATH_COUNTS_SCHEMA = "dataset_name string, path string, json_type string, occurrences bigint, responses bigint"
# Matches a string literal, a bracket, or the text between them.
_TOKEN_PATTERN = re.compile(r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++')
_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "list",
}


def list_json_paths(responses: DataFrame) -> DataFrame:
    """Count key occurrences and the responses containing them, per feed, path and JSON type.

    Paths join keys with '.' and mark objects in a list with '[]'. Spark's JSON functions need a
    schema or one pass per nesting level, so each task traverses its bodies in Python and emits only
    partial counts.
    """
    bodies = responses.where(looks_like_json(F.col("body"))).select(
        "dataset_name", "body"
    )
    return (
        repartition_small_input(bodies)
        .mapInArrow(_make_path_counter(), _PATH_COUNTS_SCHEMA)
        .groupBy("dataset_name", "path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("responses").alias("responses"),
        )
    )


def _make_path_counter() -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function that counts key paths.

    Closures are serialized by value, so executors do not need this package installed.
    """

    def raise_invalid_json(token: str) -> None:
        raise ValueError(f"{token} is not JSON")

    def parse(body: str) -> object:
        try:
            return json.loads(body, parse_int=float, parse_constant=raise_invalid_json)
        except RecursionError:
            return parse_iteratively(body)

    def parse_iteratively(body: str) -> object:
        """Parse each object or list as it closes, leaving a NaN placeholder in its parent."""
        stack = [([], [])]
        for token in _TOKEN_PATTERN.findall(body):
            if token in ("{", "["):
                stack.append(([], []))
            if not token.startswith('"') and ("NaN" in token or "Infinity" in token):
                raise_invalid_json(token)
            stack[-1][0].append(token)
            if token in ("}", "]") and len(stack) > 1:
                child = parse_level(*stack.pop())
                stack[-1][0].append("NaN")
                stack[-1][1].append(child)
        return (
            parse_level(*stack[0])
            if len(stack) == 1
            else raise_invalid_json("an open bracket")
        )

    def parse_level(tokens: list[str], children: list[object]) -> object:
        child_iter = iter(children)
        return json.loads(
            "".join(tokens), parse_int=float, parse_constant=lambda _: next(child_iter)
        )

    def iter_key_paths(body: str) -> Iterator[tuple[str, str]]:
        try:
            value = parse(body)
        except ValueError:
            return
        stack = [
            ("", document)
            for document in (value if isinstance(value, list) else [value])
        ]
        while stack:
            prefix, node = stack.pop()
            for key, child in node.items() if isinstance(node, dict) else ():
                yield prefix + key, _JSON_TYPES[type(child)]
                if isinstance(child, dict):
                    stack.append((f"{prefix}{key}.", child))
                elif isinstance(child, list):
                    stack.extend((f"{prefix}{key}[].", element) for element in child)

    def count_paths(batches: Batches) -> Batches:
        for batch in batches:
            occurrence_counts = Counter()
            response_counts = Counter()
            for feed, body in zip(*batch.to_pydict().values()):
                for (path, json_type), count in Counter(iter_key_paths(body)).items():
                    occurrence_counts[feed, path, json_type] += count
                    response_counts[feed, path, json_type] += 1
            if occurrence_counts:
                feeds, paths, json_types = zip(*occurrence_counts)
                yield pa.record_batch(
                    {
                        "dataset_name": feeds,
                        # JSON escapes can produce lone surrogates, which UTF-8 cannot encode.
                        "path": [
                            path.encode(errors="replace").decode() for path in paths
                        ],
                        "json_type": json_types,
                        "occurrences": list(occurrence_counts.values()),
                        "responses": list(response_counts.values()),
                    }
                )

    return count_paths
