"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirsad.sources.tables import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "range",
    "size",
    "sort_key",
    "digest",
    "node",
    "term",
    "vector",
    "lines",
    "item",
    "a.b`c",
)

# Synthetic edge cases for tokenizers and regular expressions.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two  spaces \t and\r\nline ends \n",
    "it's we'll THEY'RE 12 3.5 ... !?",
    "Ünïcödé ß İ ǅ   no-break   　 wide \u0085 next ﻿ mark",
    "😀 emoji 👩‍👩‍👧 é 中文 العربية \x00 nul",
    "before  <|endoftext|> after<|endoftext|>",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate synthetic words with a skewed distribution, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("ta ne ri so ku ma le di po vu".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source[, lang]]) tuples."""
    padded = ((*row, None, None)[:4] for row in rows)
    records = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text, source, lang in padded
    ]
    return create_literal_df(spark, records, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add string columns that may collide with an operator's columns, each set to its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
