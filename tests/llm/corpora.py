"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}

# Names that collide with the operators' output and intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row fields found key own_key salt members digest node cluster copies size place slot shard start range score "
    "secrets repeats hits items n_words n_hit n_tokens rate posteriors domain toxic cut contaminated odd.name"
).split()


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def mutate_text(text: str, seed: object, num_replacements: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def create_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def create_corpus_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_corpus(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, generate_text("twice", 40)),
    (5, generate_text("twice", 40)),
    (6, generate_text("twice", 40)),
    (7, generate_text("one text of an id", 30)),
    (7, generate_text("another text of that id", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-(2**63), "Ünï  ΣΑΣ 漢字 😀 é \x00\x01 İ"),
    (2**63 - 1, generate_text("very long", 250_000)),
    (8, "x" * 100_000),
]
