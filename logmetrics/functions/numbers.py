"""Numbers read from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def whole_number(text: Column, type_name: str = "bigint") -> Column:
    """The text as an integer when it is an optionally signed run of digits that fits."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(type_name))
