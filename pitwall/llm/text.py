"""Text rules that several operators share, as column expressions."""

from __future__ import annotations

import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """`text` with only A-Z lower-cased, and null as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or the first of `name`_1, `name`_2, ... that is no column of `df`, case aside."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in (f"{name}_{i}" if i else name for i in count()) if n.lower() not in taken)
