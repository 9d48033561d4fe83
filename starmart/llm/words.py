"""Words of a text as column expressions, shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_IN_A_TERM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""ASCII characters other than digits and small letters; everything else belongs to a term."""

SPACES = r"[\x09-\x0D\x20]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _split(text: Column, between: str) -> Column:
    spaced = F.trim(F.regexp_replace(text, between, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def terms(text: Column) -> Column:
    """Lower-case runs of letters, digits and non-ASCII characters; null stays null."""
    return _split(ascii_lower(text), NOT_IN_A_TERM)


def spaced_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; null stays null."""
    return _split(text, SPACES)
