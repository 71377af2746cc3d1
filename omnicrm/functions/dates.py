"""Date handling for the snapshot export, whose dates arrive as ``YYYY-MM-DD`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def is_blank(text: Column) -> Column:
    """True for null, empty or all-blank text."""
    return text.isNull() | (F.trim(text) == F.lit(""))


def try_parse_date(text: Column) -> Column:
    """Parse date text; null when blank or not a valid calendar date."""
    return F.when(is_blank(text), F.lit(None).cast("date")).otherwise(
        F.try_to_date(F.trim(text), DATE_FORMAT)
    )


def is_bad_date(text: Column) -> Column:
    """True for non-blank text that is not a valid ``YYYY-MM-DD`` date."""
    return ~is_blank(text) & F.try_to_date(F.trim(text), DATE_FORMAT).isNull()


def parse_date_strict(text: Column, column_name: str) -> Column:
    """Parse date text; blank gives null and any other unparseable text fails
    the job with an error naming the column."""
    parsed = F.try_to_date(F.trim(text), DATE_FORMAT)
    failure = F.raise_error(
        F.concat(F.lit(f"column {column_name} holds text that is not a YYYY-MM-DD date: "), text)
    )
    return F.when(is_blank(text), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, failure.cast("date"))
    )
