"""Small test corpora. All texts are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickstand.llm.tables import CORPUS_SCHEMAS
from kickstand.runtime import create_small_df
from kickstand.sources.inputs import input_path

SYLLABLES = {
    "north": "ka ri to mu sen lok vi dar ne sho".split(),
    "south": "bé la zu phi on gua ré xo ay wem".split(),
    "east": "да ми ко рус вет на жи по ль ты".split(),
}


def make_words(seed, count, lang="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def make_text(seed, count, lang="north"):
    return " ".join(make_words(seed, count, lang))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "12 34 -- 56",
    " leading and  double spaces, trailing ",
    "no break spaces\u0085here \x00 and\x1ccontrols",
    "Émile's ÉTÉ İstanbul straße 東京は晴れ 🛴🛴 é",
    "line\r\nline\r\nline\n\n \nline",
    "<|endoftext|> <s> inside</s> a ▁text▁ <unk>",
    "x" * 40_000,
    make_text("long", 60_000),
]

# Includes two texts with a null ID, two texts that share an ID, and an exact duplicate row.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, make_text("first nameless", 30)),
    (None, make_text("second nameless", 30)),
    (50, make_text("one of two", 30)),
    (50, make_text("other of two", 30)),
    *[(51, make_text("twice", 30))] * 2,
]


def documents(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those used internally by the code under test."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))


def write_table(folder, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(CORPUS_SCHEMAS[name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), input_path(str(folder), name))
    return str(folder)


def sql_rows(data_dir, table, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE {table} AS FROM '{input_path(data_dir, table)}'"
        )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


@cache
def library_tokenizer(name="byte_bpe_50k.json"):
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def library_ids(text, name="byte_bpe_50k.json"):
    return tuple(
        library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def expected_packed_ids(rows, eos_id):
    """Return every (doc_id, position, token_id) expected from packing the rows."""
    return [
        (doc_id, position, token_id)
        for doc_id, text, *_ in rows
        for position, token_id in enumerate((*library_ids(text), eos_id))
    ]
