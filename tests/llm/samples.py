"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnmill.llm.tables import SCHEMAS
from tests.helpers import make_df

SYLLABLES = [consonant + vowel for consonant in "klmnprstvz" for vowel in "aeiou"]
VOCABULARY = [*SYLLABLES, *(a + b for a in SYLLABLES for b in SYLLABLES)]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(VOCABULARY) + 5)))

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünï çödé ÜNÏ   日本語 😀 İstanbul ΟΔΟΣ é",
    "nul\x00byte \x00 \x1c\x85 end\r\n\r\nend\r\n",
    "x" * 5_000,
    "la " * 3_000,
]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(
        random.Random(str(seed)).choices(
            VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=n_words
        )
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "site"
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, SCHEMAS["documents"], rows)


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns with the given names, plus some that may collide with operators' intermediate columns."""
    extra_columns = dict.fromkeys(
        [*column_names, "host", "key", "count", "value", "row", "a.b"], lit("extra")
    )
    return df.withColumns(extra_columns)
