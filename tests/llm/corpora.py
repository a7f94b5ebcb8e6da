"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotawatch.llm.inputs import SCHEMAS

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "wh", "ed", "ly", "St", "sh"],
    "bb": ["é", "eau", "oi", "que", "ç", "eux", "È", "ou", "ai", "elle"],
    "cc": ["sch", "ü", "ung", "ei", "ß", "keit", "ge", "ä", "Zu", "ich"],
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "doc variant identity key row slot content size start end home shard group rank count language"
    " block tokens features probability prediction grams tree node"
).split()


def table(spark, rows, schema):
    struct = StructType.fromDDL(schema)
    rows = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def documents(spark, rows):
    return table(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df, *extra_columns):
    names = [
        name
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in names})


def write_data_dir(spark, directory, **tables):
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(
            str(Path(directory) / f"{name}.parquet")
        )
    return str(directory)


def read_stored_rows(data_dir, name, *columns):
    arrow_table = pq.read_table(
        Path(data_dir) / f"{name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def words(rng, count, lang="aa"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng, count, lang="aa"):
    return " ".join(words(rng, count, lang))


def apply_random_edits(rng, text, num_edits):
    parts = text.split(" ")
    for _ in range(num_edits):
        position = rng.randint(0, len(parts))
        parts[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return " ".join(parts)


def generate_corpus_with_duplicates(seed):
    """Generate documents with exact and near duplicates, shared passages, periodic and blank text."""
    rng = random.Random(seed)
    originals = [
        generate_text(rng, rng.randint(1, 150), rng.choice(["aa", "bb"]))
        for _ in range(30)
    ]
    passage = generate_text(rng, 60, "bb")
    line = generate_text(rng, 14)
    texts = originals + rng.choices(originals, k=10)
    texts += [
        apply_random_edits(rng, text, rng.randint(1, 4))
        for text in rng.choices(originals, k=30)
    ]
    texts += [
        f"{generate_text(rng, 12)} {passage} {generate_text(rng, rng.randint(0, 12))}"
        for _ in range(50)
    ]
    texts += [
        f"{generate_text(rng, 15)}\n{line}\n{generate_text(rng, 15)}" for _ in range(20)
    ]
    texts += [
        passage.replace(" ", " \t\n", 9),
        passage.upper(),
        f"{line} x {line} y " * 2,
    ]
    texts += [
        "z" * 99,
        "y" * 100,
        "x" * 101,
        "q " * 20,
        "r " * 21,
        "ab c " * 300,
        "é" * 333,
    ]
    texts += [None, "", " \n\x0b\x0c\r\t", "\x00" * 150, "no break here"]
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))
