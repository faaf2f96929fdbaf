"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a b c\x1fd \x00",
    "ÀÉ 😀😀 漢字 İx",
    "x" * 3000,
    "\n\nend\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of two- to five-letter words, sampled uniformly from a vocabulary of the given size."""
    digits_to_letters = str.maketrans("0123456789", "aeiontsrlé")
    return " ".join(
        str(rng.randrange(vocab_size) + 10).translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_docs_df(spark, rows):
    """Create a documents DataFrame from tuples of doc_id and text, optionally followed by lang and source."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table)


def with_conflicting_columns(docs, *names: str):
    """Add columns whose names collide with those an operator uses."""
    return docs.withColumns({name: F.lit("mine") for name in names})


def collect_row_counts(df, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def span_positions(spans) -> set[int]:
    return {pos for span in spans for pos in range(span["start"], span["end"])}
