"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r ",
    "One",
    "  two  Words \n",
    "it's  a\u00a0 b \u00a0c\u2003 d\u0085\ne \n\n f\x1f g\u3000 h\r\ni\t j",
    "Grüße à é 倉庫 \U0001f3ed ÉCOLE",
    "nul\x00byte <|endoftext|> 12345 #*$%&|<>",
    "x" * 3_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    row size rank position total key_range tie first_rank source content copy bytes spans whole cuts
    bucket node component
    words body lines n_words i start ids score kept payload original dimension block odd.name
""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [". ", ". ", ", ", ".\n"]
    words = (
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame of (ID, text) pairs in random order across partitions, with conflicting columns added."""
    rows = list(rows)
    random.Random(0).shuffle(rows)
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in _CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert all(
        row[name] == name for row in df.collect() for name in _CONFLICTING_COLUMNS
    )


def with_edge_case_ids(texts: list) -> list[tuple]:
    """Assign negative and positive IDs, then append a null ID, a reused ID with different text, and a duplicate row."""
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    return [
        *rows,
        (None, random_text(901, 30)),
        (rows[0][0], random_text(902, 30)),
        *[(2**62, random_text(903, 30))] * 2,
    ]
