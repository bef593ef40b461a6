"""Java string rules expressed as Spark column expressions.

Log and text files in this domain are traditionally cut with Java's
``String.split`` and ``String.trim``.  Their rules differ from Spark's
built-ins in small ways that change results, so the exact rules live here:

* ``split`` drops *trailing* empty fields (Spark keeps them); an empty
  string gives one empty field, and a string made only of delimiters gives
  no field at all.
* ``trim`` strips every character from U+0000 to U+0020 at both ends
  (Spark's ``trim`` strips only the space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 .. U+0020, the set that Java's String.trim removes.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def strip_controls(col: Column | str) -> Column:
    """Remove characters U+0000-U+0020 from both ends, like Java's trim."""
    return F.btrim(_col(col), F.lit(CONTROL_CHARS))


def java_split(col: Column | str, delimiter: str, *, regex: bool = False) -> Column:
    """Split like Java's ``String.split`` with the default limit.

    ``delimiter`` is a single literal character, or with ``regex=True`` a
    pattern that matches a maximal run of delimiter characters (such as
    ``\\W+``).  A null input stays null.
    """
    c = _col(col)
    if regex:
        pattern = delimiter
        stripped = F.regexp_replace(c, F.lit(f"(?:{delimiter})\\z"), F.lit(""))
    else:
        if len(delimiter) != 1:
            raise ValueError("a literal delimiter must be one character")
        pattern = _escape(delimiter)
        stripped = F.rtrim(c, F.lit(delimiter))
    only_delimiters = (stripped == "") & (c != "")
    return F.when(only_delimiters, F.array().cast("array<string>")).otherwise(
        F.split(stripped, pattern, -1))


def is_dotted_quad(col: Column | str) -> Column:
    """True for four runs of ASCII digits joined by dots (shape only)."""
    return _col(col).rlike(r"\A[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z")


def _escape(ch: str) -> str:
    return "\\" + ch if ch in r".$|()[]{}^?*+\\" else ch


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
