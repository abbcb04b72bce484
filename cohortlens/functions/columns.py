"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; anything else (spaces, time part, other separators,
    impossible calendar dates) gives null instead of raising."""
    c = col(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    ok = c.rlike(ISO_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == c)
    return F.when(ok, parsed)


def nan_to_null(c: str | Column) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))


def safe_den(c: str | Column) -> Column:
    """A zero denominator becomes 1, so x / 0 reads as x."""
    c = col(c)
    return F.when(c == 0, F.lit(1)).otherwise(c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    return col(num).cast("double") / safe_den(den).cast("double")


def pct(num: str | Column, den: str | Column) -> Column:
    """(100 x num) / den with a zero den replaced by 1; null in, null out; uncapped."""
    return (F.lit(100.0) * col(num).cast("double")) / safe_den(den).cast("double")


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round half to even on the scaled double, and clear negative zero."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def sum_or_null(cols: list[str | Column]) -> Column:
    """Plain chained addition: any null term nulls the sum."""
    return reduce(lambda a, b: a + b, [col(c) for c in cols])


def encode_flag(c: str | Column, true_values=("Yes", "M"), false_values=("No", "F")) -> Column:
    """Exact text match: true values give 1, false values 0, anything else null."""
    c = col(c)
    return F.when(c.isin(*true_values), F.lit(1)).when(c.isin(*false_values), F.lit(0)).cast("int")
