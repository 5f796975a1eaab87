"""Text comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICU root collation at primary strength: case, accents and composed versus
# decomposed forms compare equal; the dotless i stays its own letter; blanks count.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def case_accent_insensitive(text: Column | str) -> Column:
    """The text under a case- and accent-insensitive collation, for grouping and joins."""
    return F.collate(text, CASE_ACCENT_INSENSITIVE)
