"""Fields of Common and Combined Log Format lines, cut by position.

A line such as::

    10.0.0.1 - - [15/Jul/2009:14:58:59 -0700] "GET /index.html HTTP/1.1" 200 512

is split at every single space (Java rules, see ``javastr``).  Fields are
numbered from 1 and read one at a time with ``split_part`` after counting
delimiters, so a short line gives null instead of raising, and each value
is a small flat expression: filters that Catalyst pushes below a
projection repeat only that small expression, never a whole split.  Times are text slices: the month name
must be exactly ``Jan`` ... ``Dec`` and the hour ``00`` ... ``23``; day, year
and zone are ignored unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weblex.functions.javastr import java_split

# Month abbreviations as written in log timestamps, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_HOURS = [f"{h:02d}" for h in range(24)]


def log_fields(line: Column | str) -> Column:
    """The line split at every single space, Java rules (an array)."""
    return java_split(line, " ")


def word_pieces(line: Column | str) -> Column:
    """The line split at every run of characters other than ``[A-Za-z0-9_]``."""
    return java_split(line, r"\W+", regex=True)


def part_count(text: Column, delimiter: str) -> Column:
    """How many parts Java's split gives for a one-character literal delimiter.

    Trailing delimiters are dropped first; '' has one (empty) part and a
    string made only of delimiters has none.  Plain arithmetic on
    delimiter counts (no CASE), so Spark can share it between uses.
    """
    stripped = F.rtrim(text, F.lit(delimiter))
    inner = F.length(stripped) - F.length(F.replace(stripped, F.lit(delimiter), F.lit("")))
    only_delimiters = ((stripped == "") & (text != "")).cast("int")
    return inner + 1 - only_delimiters


def raw_part(text: Column, delimiter: str, k: int) -> Column:
    """Part ``k`` (1-based) of the Java split, or '' when there are fewer parts."""
    return F.split_part(F.rtrim(text, F.lit(delimiter)), F.lit(delimiter), F.lit(k))


def part(text: Column, delimiter: str, k: int) -> Column:
    """Part ``k`` (1-based) of the Java split, or null when there are fewer parts."""
    return F.when(part_count(text, delimiter) >= k, raw_part(text, delimiter, k))


def _line(line: Column | str) -> Column:
    return F.col(line) if isinstance(line, str) else line


def field_count(line: Column | str) -> Column:
    """Number of space-separated fields (Java rules); null for a null line."""
    return part_count(_line(line), " ")


def field(line: Column | str, k: int) -> Column:
    """Field ``k`` (1-based) of the line, or null when the line has fewer fields."""
    return part(_line(line), " ", k)


def raw_field(line: Column | str, k: int) -> Column:
    """Field ``k`` (1-based), or '' when the line has fewer fields."""
    return raw_part(_line(line), " ", k)


def date_parts_count(line: Column | str) -> Column:
    """Number of '/'-parts of field 4 (meaningful for lines with four fields)."""
    return part_count(raw_field(line, 4), "/")


def third_date_part(line: Column | str) -> Column:
    """The third '/'-part of field 4 (date-time and hour), '' when absent."""
    return raw_part(raw_field(line, 4), "/", 3)


def month_of_year(line: Column | str) -> Column:
    """Month 1-12 from part 2 of field 4, or null.

    Null when the line has under four fields, field 4 has under two
    '/'-parts, or part 2 is not exactly a month abbreviation (a missing
    part reads as '', which is no month).
    """
    return month_in(raw_field(line, 4))


def month_in(time: Column) -> Column:
    """Month 1-12 from the text of field 4, or null.

    The text is read once here, since filters on the month repeat this expression.
    """
    name = F.regexp_extract(time, r"\A[^/]*+/(" + "|".join(MONTHS) + r")(?:/|\z)", 1)
    numbers = F.create_map(*[F.lit(x) for pair in enumerate(MONTHS, 1) for x in reversed(pair)])
    return F.try_element_at(numbers, name)


def hour_of_day(line: Column | str) -> Column:
    """Hour 0-23 when characters 6-7 of field 4's third '/'-part are '00' ... '23', else null."""
    return hour_in(raw_field(line, 4))


def hour_in(time: Column) -> Column:
    """Hour 0-23 from the text of field 4, or null."""
    h = F.substring(raw_part(time, "/", 3), 6, 2)
    return F.when(h.isin(*_HOURS), h.cast("int"))


def status_token(line: Column | str) -> Column:
    """The second-to-last word piece of the line (the classic status rule).

    Right for ``... 200 512``; gives ``1`` for ``... HTTP/1.1" 304 -`` and an
    agent fragment for Combined Log Format.  Null under two pieces.  Only the
    end of the line is cut, as it is read backwards.
    """
    token = F.regexp_extract(F.reverse(_line(line)), r"\A\W*+\w++\W++(\w*+)", 1)
    return F.when(has_two_pieces(line), F.reverse(token))


def has_two_pieces(line: Column | str) -> Column:
    """Whether :func:`word_pieces` gives two or more: some word character follows another kind."""
    return _line(line).rlike(r"\W\w")


def status_field(line: Column | str) -> Column:
    """The HTTP status written after the quoted request, or null.

    The text after the second '"' must be a single space, exactly three
    ASCII digits, then a space or the end of the line.
    """
    code = F.regexp_extract(_line(line), r'\A[^"]*"[^"]*" ([0-9]{3})(?: |\z)', 1)
    return F.when(code != "", code)


def response_bytes_text(line: Column | str) -> Column:
    """The byte-count field written after a valid status, or null.

    As for :func:`status_field`, the status must follow the quoted request
    after one space; the next space-separated field (up to a space or the
    end of the line) is returned as written: digits, ``-`` or anything else.
    """
    text = F.regexp_extract(_line(line), r'\A[^"]*"[^"]*" [0-9]{3} ([^ ]*)', 1)
    return F.when(status_field(line).isNotNull() & _line(line).rlike(
        r'\A[^"]*"[^"]*" [0-9]{3} '), text)


def request_target(line: Column | str) -> Column:
    """Second space-separated element of the first quoted part, or null."""
    quoted = raw_part(_line(line), '"', 2)
    present = (part_count(_line(line), '"') >= 2) & (part_count(quoted, " ") >= 2)
    return F.when(present, raw_part(quoted, " ", 2))


def image_category(line: Column | str) -> Column:
    """'jpg', 'gif' or 'other' from the lower-cased request target, or null.

    The whole target counts, query string included, so ``a.jpg?w=1`` and
    ``.jpeg`` are 'other' while ``.JPG`` is 'jpg'.
    """
    # The target as in request_target, with the space before it, so never '' if
    # there is one.  Its end is looked up, so that the line is read once.
    target = F.regexp_extract(_line(line), r'\A[^"]*+"[^" ]*+((?= ++[^" ]) [^" ]*+)', 1)
    end = F.lower(F.substring(target, -4, 4))
    kinds = F.array(F.lit("other"), F.lit(None), F.lit("jpg"), F.lit("gif"))
    return F.get(kinds, F.array_position(F.array(F.lit(""), F.lit(".jpg"), F.lit(".gif")), end).cast("int"))


_DAY = r"\A\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:"
# Three fields, then '[dd/Mon/yyyy:HH:MM:SS' and '+hhmm]' as fields 4 and 5.
_STAMP = (r"\A[^ ]*+ [^ ]*+ [^ ]*+ \[([0-9]{2}/(?:" + "|".join(MONTHS)
          + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\](?: |\z)")


def _exact_month(f4: Column) -> Column:
    """The month name in '[dd/Mon/...' is written exactly (parsing ignores case)."""
    return F.substring(f4, 5, 3).isin(*MONTHS)


def local_date(line: Column | str) -> Column:
    """Local calendar date from a field 4 that begins '[dd/Mon/yyyy:', or null."""
    f4 = raw_field(line, 4)
    ok = f4.rlike(_DAY) & _exact_month(f4)
    return F.when(ok, F.try_to_date(F.substring(f4, 2, 11), "dd/MMM/yyyy"))


def request_instant(line: Column | str) -> Column:
    """UTC instant of fields 4-5 '[dd/Mon/yyyy:HH:MM:SS' '+hhmm]', or null.

    The local time must be a real calendar time with the month written
    exactly and the hour 00-23; the instant is the local time minus the
    zone offset.  Both fields are found in one pass over the line's start,
    since filters on the instant repeat this expression.
    """
    stamp = F.regexp_extract(_line(line), _STAMP, 1)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
