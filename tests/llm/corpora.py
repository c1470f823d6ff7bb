"""Builders for small test corpora. All text is synthetic."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row key digest group size shard slot rank ids kept spans gaps tail doc line numbers first_line
    n_words n_lines score kin node vector start dotted.name
""".split()


def generate_text(seed: int, n_words: int, per_line: int = 20) -> str:
    """Generate lines of synthetic words, with an English stop word as every fourth word."""
    rng = np.random.default_rng(seed)
    syllables = "ba ko mi ter ling ost an ré dus vel ion sha pru ek".split()
    words = ["".join(parts) for parts in rng.choice(syllables, (n_words, 3))]
    words[::4] = rng.choice(["the", "of", "and", "to"], len(words[::4])).tolist()
    lines = (words[start : start + per_line] for start in range(0, n_words, per_line))
    return "\n".join(map(" ".join, lines))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace `n_replacements` random words, each with one of three placeholder words."""
    rng = np.random.default_rng(seed)
    words = text.split(" ")
    for index in rng.choice(len(words), n_replacements, replace=False):
        words[index] = f"other{rng.integers(3)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "word"),
    (5, "  Two  spaces,\ta tab\r\nand odd gaps\x1c ▁ <s> </s> <|endoftext|> "),
    (6, "Ünïcödé İß ΣΑΣ é ́x 漢字かな 🙂👩‍👩‍👧 \x00 � 12345 it's"),
    (7, generate_text(1, 30_000)),
    (8, "x" * 20_000 + "on" * 5_000),
    (9, generate_text(2, 80)),
    (9, generate_text(2, 80)),
    (9, generate_text(3, 60)),
    (None, generate_text(4, 70)),
    (None, None),
    (-(2**63), generate_text(2, 80)),
    (2**63 - 1, "?! 42"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words_in(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
