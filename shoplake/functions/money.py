"""Money column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_cents(column: str | Column) -> Column:
    """Round to two decimal places, exact halves to the even cent.

    Spark rounds a double on its shortest decimal text, so 2.675 gives 2.68.
    """
    column = F.col(column) if isinstance(column, str) else column
    return F.bround(column, 2)
