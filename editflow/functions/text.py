"""Display text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_title(title: Column) -> Column:
    """Display form of a page title: every underscore becomes a space; NULL stays NULL.

    Applied only for display, after grouping and ranking on the raw title.
    """
    return F.translate(title, "_", " ")
