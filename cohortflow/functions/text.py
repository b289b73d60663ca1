"""Text expressions: blank handling and offense keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank(text: Column) -> Column:
    """Null text as ``''``: the records treat an empty field and a missing one alike.

    Nothing else changes: no trimming, no case folding, no space collapsing.
    """
    return F.coalesce(text, F.lit(""))


def offense_class(key: Column, separator: str = "|") -> Column:
    """The class of an offense key: the text after the last separator."""
    return F.substring_index(key, separator, -1)


def offense_key(name: Column, cls: Column, separator: str = "|") -> Column:
    """``description|class`` with null parts read as blanks."""
    return F.concat(blank(name), F.lit(separator), blank(cls))
