"""Helpers for building synthetic test corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

SYLLABLES = "an ble de ea er ha in ké mo nö or ra sh st th ti un".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é ü 😀 \x00 ▪",
    "\n\na\n\na\n",
    "same same same same",
]
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int | str, n_words: int) -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    delimited_words = (
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in random_words
    )
    return "".join(delimited_words).strip()


def mutate_text(text: str, seed: int | str, n_changes: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_changes):
        tokens[position] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER_ASCII if lower else {}))


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id long, text string", list(rows)).coalesce(2)
