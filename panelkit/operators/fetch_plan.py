"""Which days of which series still have to be fetched.

Needed and fetched ranges of days are subtracted with one sweep per series.
Every range becomes two changes, one where it starts and one after it ends, and
the changes of a day are added up before the shuffle.  A series therefore never
has more rows than there are days, however often it is fetched, and no range is
written out day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def needed_ranges(members: DataFrame, studies: DataFrame) -> DataFrame:
    """The date range of every code that a comparison or a study refers to (nulls: open)."""
    codes = F.filter(F.concat(F.array("treated"), F.coalesce("donors", F.array())), lambda c: c.isNotNull())
    return (members.select("code", "start_date", "end_date")
            .unionByName(studies.select(F.explode(codes).alias("code"), "start_date", "end_date")))


def _changes(ranges: DataFrame, first: str, last: str, need: int, have: int) -> DataFrame:
    """What starts on ``first`` and ends after ``last``; ranges that end before they start are dropped."""
    ends = F.explode(F.array(F.struct(F.col(first).alias("day"), F.lit(1).alias("sign")),
                             F.struct(F.date_add(last, 1).alias("day"), F.lit(-1).alias("sign"))))
    return (ranges.where(F.col(first) <= F.col(last)).select("code", ends.alias("e"))
            .select("code", "e.day", (F.col("e.sign") * need).alias("need"), (F.col("e.sign") * have).alias("have")))


def missing_ranges(needed: DataFrame, fetches: DataFrame) -> DataFrame:
    """The longest runs of days that are needed and were never fetched, per code.

    ``needed`` holds ``(code, start_date, end_date)``, both days included.  An open
    start means the earliest day ever requested.  Days after the latest fetch are
    not needed yet.  A successful fetch covers the days it asked for up to the day
    it ran.  ``last_status`` is the status of the code's latest fetch, null if there
    was none.  With an empty ``fetches``, only ranges with both dates are known to
    be needed.
    """
    bounds = fetches.agg(F.min("requested_start").alias("first"), F.max("fetched_at").cast("date").alias("last"))
    first, last = bounds.select("first").scalar(), bounds.select("last").scalar()
    wanted = needed.select("code", F.coalesce("start_date", first).alias("a"),
                           F.least(F.coalesce("end_date", last), last).alias("b"))
    covered = (fetches.where(F.col("status") == "ok").join(needed.select("code"), "code", "left_semi")
               .select("code", F.col("requested_start").alias("a"),
                       F.least("requested_end", F.col("fetched_at").cast("date")).alias("b")))
    days = (_changes(wanted, "a", "b", 1, 0).unionByName(_changes(covered, "a", "b", 0, 1))
            .groupBy("code", "day").agg(F.sum("need").alias("need"), F.sum("have").alias("have")))
    by_day = Window.partitionBy("code").orderBy("day")
    missing = (F.sum("need").over(by_day) > 0) & (F.sum("have").over(by_day) == 0)
    spans = days.select("code", "day", missing.alias("missing"), F.lead("day").over(by_day).alias("next"))
    starts = F.col("missing") & ~F.coalesce(F.lag("missing").over(by_day), F.lit(False))
    runs = (spans.withColumn("run", F.sum(starts.cast("int")).over(by_day)).where("missing")
            .groupBy("code", "run").agg(F.min("day").alias("first_day"), F.date_sub(F.max("next"), 1).alias("last_day")))
    latest = fetches.groupBy("code").agg(
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"))
    return runs.join(latest, "code", "left").select("code", "first_day", "last_day", "last_status")
