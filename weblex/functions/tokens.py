"""Word tokens: maximal runs of ASCII letters, digits and underscore.

Every other character separates tokens, so ``don't`` gives ``don`` and
``t``, ``café`` gives ``caf`` and Hangul gives nothing.  Java's and Spark's
``\\w`` are ASCII-only, which is exactly this rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\w+"


def tokens(col: Column | str) -> Column:
    """Array of the tokens of a text column, in order, case kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)
