"""Corpus words that a misspelt vocabulary entry may stand for.

Two words within two edits of each other have a form in common once up to
two characters are taken out of each.  That also holds for their first few
characters alone.  So both sides are listed under all such forms of their
beginnings and joined on them, and only words that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters at the start of a word that its forms are made of.
BEGINNING = 10
MOST_EDITS = 2


def shortened_forms(word: Column) -> Column:
    """The first characters of a word with up to two of them taken out (distinct)."""
    def without(text: Column) -> Column:
        # A place past the end takes nothing out.
        return F.transform(F.sequence(F.lit(1), F.lit(BEGINNING)), lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(BEGINNING))))

    one_less = F.array_distinct(without(F.substring(word, 1, BEGINNING)))
    return F.array_distinct(F.concat(F.array(F.substring(word, 1, BEGINNING)), one_less, F.flatten(F.transform(one_less, without))))


def spelling_suggestions(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """``entry, word, distance, cnt``: the words at one or two edits from each entry.

    ``entries`` has distinct ``word`` values, ``counts`` a row for each corpus
    ``word`` with its ``cnt``.  An edit puts in, takes out or replaces one
    character; swapping two neighbours takes two edits.  Every such word is
    listed, however short or rare.
    """
    asked = entries.select(F.col("word").alias("entry"), F.explode(shortened_forms(F.col("word"))).alias("form"))
    known = counts.select("word", "cnt", F.explode(shortened_forms(F.col("word"))).alias("form"))
    near = F.abs(F.length("entry") - F.length("word")) <= MOST_EDITS
    met = asked.join(known, "form").where(near).select("entry", "word", "cnt").distinct()
    return met.select("entry", "word", F.levenshtein("entry", "word", MOST_EDITS).alias("distance"), "cnt").where("distance > 0")
