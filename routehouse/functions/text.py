"""Text normalisation used to compare names and addresses loosely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squash(text: Column) -> Column:
    """Trim, collapse runs of white space to one space and lower-case (Unicode-aware)."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))
