"""Helpers for building small synthetic corpora, and edge cases that every operator must handle."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "!!! ???",
    "one",
    "Twice  spaced, not broken   wide\n  x\r\nlast line\n",
    "we're sure it's 'll 'r 'ra !!'s I'VE 1234",
    "café café 'ś İstanbul ΟΔΟΣ ﬁn 한 ≠ ạ́",
    "日本語のテキスト 😀👩‍👩‍👧 \x00 \x85 ﻿ end",
    "a  <|endoftext|> b\n <|startoftext|>x<|endoftext|><|endof",
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "doc_key",
    "_doc_key",
    "size",
    "count",
    "label",
    "_salt",
    "line",
    "shard",
    "a.b",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of `doc_id`, `text` and optionally `lang` and `source`."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a map column that Spark cannot hash or compare."""
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("k"), F.lit("v"))}
    )


def prose(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, so that texts with different seeds have almost no overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "changed") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def ascii_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_tokenizer(filename: str) -> Tokenizer:
    """Load a public tokenizer from `TOKENIZER_DIR` using the `tokenizers` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))
