"""Typed, distinct records from tables whose columns are all text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.functions.text import WHITESPACE_RUN

# A number from 1 to 5 in ASCII digits, such as 4, 04 or 4.50.
STARS = r"\A0*([1-4](\.[0-9]+)?|5(\.0+)?)\z"
# Ways to write a date: the pattern, and how its groups give YYYY-MM-DD.
DATE_FORMS = {
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(T00:00:00Z)?\z": "$1",
    r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z": "$3-$1-$2",
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z": "$1-$2-$3",
}


def trimmed(text: Column) -> Column:
    """The text without surrounding ASCII white space."""
    return F.regexp_replace(text, rf"\A{WHITESPACE_RUN}|{WHITESPACE_RUN}\z", "")


def star_rating(text: Column) -> Column:
    """The rating as a number from 1 to 5, null if the text is none."""
    value = trimmed(text)
    return F.when(value.rlike(STARS), value.try_cast("double"))


def calendar_date(text: Column) -> Column:
    """The date that the text gives in one of ``DATE_FORMS``, null if there is no such day."""
    value = trimmed(text)
    iso = F.coalesce(*(F.when(value.rlike(form), F.regexp_replace(value, form, order)) for form, order in DATE_FORMS.items()))
    return F.when(~iso.startswith("0000"), iso.try_cast("date"))  # the calendar has no year 0


def distinct_records(table: DataFrame, number: str) -> DataFrame:
    """One row for each different record, with its lowest ``number`` and ``n_copies``.

    Records are the same if they agree in all columns but ``number``; nulls
    agree with nulls.  Tasks merge copies before the shuffle, so a record that
    makes up a large part of the table is no hot spot.
    """
    columns = [c for c in table.columns if c != number]
    return table.groupBy(*columns).agg(F.min(number).alias(number), F.count("*").alias("n_copies"))
