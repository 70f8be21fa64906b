"""Quarter labels and period arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A workbook quarter label once every space (U+0020) is removed: four digits,
# an upper-case Q and the quarter number 1 to 4, e.g. "2012Q1".
QUARTER_LABEL = r"^([0-9]{4})Q([1-4])\z"


def quarter_start(label: str | Column) -> Column:
    """First day of the quarter named by ``label`` (``2012 Q1`` -> 2012-01-01).

    Spaces are removed first, so ``2012  Q1`` and `` 2012 Q1 `` parse too.
    Anything else, including ``Q0``/``Q5``, free text and null, gives null.
    """
    c = F.col(label) if isinstance(label, str) else label
    squeezed = F.replace(c, F.lit(" "), F.lit(""))
    good = squeezed.rlike(QUARTER_LABEL)
    year = F.regexp_extract(squeezed, QUARTER_LABEL, 1).cast("int")
    quarter = F.regexp_extract(squeezed, QUARTER_LABEL, 2).cast("int")
    return F.when(good, F.make_date(year, quarter * 3 - 2, F.lit(1)))


def add_quarters(ts: str | Column, steps: str | Column | int) -> Column:
    """Start of the quarter ``steps`` quarters after the quarter holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    s = F.lit(steps) if isinstance(steps, int) else (F.col(steps) if isinstance(steps, str) else steps)
    return F.add_months(F.trunc(t, "quarter"), s * 3)


def add_months_keep_end(ts: str | Column, months: str | Column) -> Column:
    """``ts`` plus calendar months; a month-end date stays at month end.

    This is the stepping of a series dated at period end (2020-03-31 plus
    three months is 2020-06-30) as well as of one dated at period start.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    m = F.col(months) if isinstance(months, str) else months
    moved = F.add_months(t, m)
    return F.when(t == F.last_day(t), F.last_day(moved)).otherwise(moved)
