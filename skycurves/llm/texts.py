"""Column expressions for the document `text` column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the binary SHA-256 digest of `text`, a compact key for matching identical texts."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func` to the result.

    Spark inlines an expression wherever it is referenced, so inside a `transform` or `filter`
    lambda it would otherwise be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
