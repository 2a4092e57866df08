"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = {
    "en": "the and ing er wh st ould ly of to".split(),
    "de": "sch ein ung der ich kei zu ü ß ver".split(),
    "fr": "eau que é le oi ment ai ç eux les".split(),
}

# Column names that collide with the operators' own columns, plus some that require quoting.
COLLIDING_COLUMNS = (
    "row key hash n count rank order score spans copy rate shard prefix owner slot length offset ids lane chunk node "
    "draw number training strict kept Lang_Pred n_bytes n_tokens a.b c`d"
).split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or duplicate words in ``text``."""
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(4)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


EDGE_CASE_DOCS = [
    Doc(1, generate_text(1, 80)),
    Doc(1, generate_text(1, 80)),
    Doc(1, generate_text(2, 60, "de"), "de", "books"),
    Doc(-5, generate_text(1, 80), None, None),
    Doc(None, generate_text(1, 80)),
    Doc(None, generate_text(3, 50, "fr"), "fr"),
    Doc(None, None, None, None),
    Doc(2, None),
    Doc(3, ""),
    Doc(4, " \t\r\n\x0b\x0c "),
    Doc(5, "Two words"),
    Doc(6, "two\nWORDS "),
    Doc(7, "É é 日本語 😀 <|endoftext|>  it's\n\n 42", None),
    Doc(8, "12345 !!!"),
    Doc(9, generate_text(4, 30_000)),
    Doc(2**63 - 1, generate_text(4, 30_000) + " end"),
    Doc(10, "x" * 3000, None),
]


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    schema = pa.schema(
        zip(
            Doc._fields, [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
        )
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in rows], schema)
    ).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))
