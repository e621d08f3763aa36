"""Small test corpora covering edge cases. All texts are synthetic."""

import io
import os
import random
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CLASHING_COLUMNS = """key row id code root range size count unit score rank label weight target position
    _key _salt _block _draw host votes vector cell digest payload original""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne ri so mu ka le di po"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "One two THREE",
    "É é İ ß ΣΑΣ é ́a 😀 漢字 no break\x1c\x85\x00﻿",
    "it's <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> 1234 ...!!! </w> 'LL",
    "a" * 3_000,
    "ab " * 500,
    generate_text(1, 30_000),
]

EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-(2**63), generate_text(2, 50)),
    (2**63 - 1, generate_text(3, 50)),
    (None, generate_text(4, 50)),
    (40, generate_text(5, 50)),
    (40, generate_text(5, 50)),
    (41, generate_text(6, 50)),
    (41, generate_text(7, 50)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in [*CLASHING_COLUMNS, "a.b"]})


def documents(spark: SparkSession, data, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return with_clashing_columns(create_df(spark, data, schema).coalesce(3))


def count_text_shuffles(df: DataFrame) -> int:
    """Count the exchanges in the physical plan that shuffle full documents."""
    plan = io.StringIO()
    with redirect_stdout(plan):
        df.select("*").explain("formatted")
    return len(
        re.findall(
            r"\) Exchange\nInput \[\d+\]: \[key#\d+, (row|first)#", plan.getvalue()
        )
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def load_reference_tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
