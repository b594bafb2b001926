"""Column expressions shared by the text operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from orthant.functions.keys import quoted


def column(name: str) -> Column:
    """Return the column ``name``, escaping any dots or backticks in the name."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_hash_sample(hash_col: Column, fraction: Column | float) -> Column:
    """Return whether a 64-bit hash falls in a deterministic sample of the given ``fraction``."""
    return F.pmod(hash_col, F.lit(1 << 52)) / (1 << 52) < fraction
