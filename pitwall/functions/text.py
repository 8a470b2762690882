"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every space-separated word, lower-case the rest.

    Only a space starts a word: hyphens and apostrophes do not, and nothing is trimmed.
    NULL stays NULL. Applying it twice gives the same result as applying it once.
    """
    return F.initcap(_col(c))


def full_name(given: Column | str, family: Column | str) -> Column:
    """Given and family name joined by one space, then title-cased.

    A NULL part is skipped without leaving a stray space; two NULL parts give ''.
    """
    return title_case(F.concat_ws(" ", _col(given), _col(family)))


def digits_only(c: Column | str) -> Column:
    """TRUE when the text is one or more ASCII digits; FALSE otherwise, NULL included."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))
