"""Date and epoch helpers as Column expressions.

Every helper works on a literal or on a whole column of dates, and none depends
on the session time zone: days are counted with ``unix_date`` /
``date_from_unix_date`` and instants with ``unix_seconds`` /
``timestamp_seconds``, all of which are zone-free.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
#: Length of the trailing window, in calendar months.
DEFAULT_MONTHS = 6
#: Run date used when none is given.
DEFAULT_AS_OF = "2015-01-02"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A date literal from ``'YYYY-MM-DD'``, a ``date`` or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp (time of day ignored)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def months_back(d, months: int = DEFAULT_MONTHS) -> Column:
    """The same day number ``months`` calendar months earlier, clamped to month end.

    ``add_months`` rolls the year and clamps the day to the target month's
    length; a month end does not snap to a month end (2024-06-30 -> 2023-12-30).
    """
    return F.add_months(as_date(d), -months)


def date_to_epoch(d) -> Column:
    """Epoch seconds of UTC midnight of a date, as a 64-bit integer."""
    return F.unix_date(as_date(d)).cast("long") * F.lit(SECONDS_PER_DAY)


def cutoff_epoch(as_of, months: int = DEFAULT_MONTHS) -> Column:
    """Cutoff of a run date: UTC midnight ``months`` months back, epoch seconds."""
    return date_to_epoch(months_back(as_of, months))


def epoch_to_timestamp(t) -> Column:
    """Epoch seconds to a timestamp (an instant; null stays null)."""
    return F.timestamp_seconds(_col(t))


def epoch_to_iso(t) -> Column:
    """Epoch seconds to ``yyyy-MM-ddTHH:mm:ss`` in UTC, with no zone suffix."""
    t = _col(t).cast("long")
    day = F.floor(t / SECONDS_PER_DAY)
    secs = t - day * SECONDS_PER_DAY
    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        F.format_string("%02d:%02d:%02d",
                        F.floor(secs / 3600).cast("int"),
                        F.floor((secs % 3600) / 60).cast("int"),
                        (secs % 60).cast("int")),
    )


def epoch_day(t) -> Column:
    """The UTC date of epoch seconds; times beyond the years 1 to 9999 count as the
    first or last day of that span, so that a mistaken unit cannot fail a job. Null stays null."""
    day = F.floor(_col(t) / SECONDS_PER_DAY)
    bounded = F.least(F.greatest(day, F.lit(-719_162)), F.lit(2_932_896))
    return F.when(day.isNotNull(), F.date_from_unix_date(bounded.cast("int")))


def review_day(t) -> Column:
    """Bucket day of a review time: the UTC date of ``t - 1`` second.

    Day ``d`` holds times after midnight of ``d`` up to midnight of ``d + 1``, so
    ``review_day >= cutoff date`` is exactly ``t > cutoff`` for a midnight cutoff.
    """
    return epoch_day(_col(t) - 1)


def snapshot_name(cutoff) -> Column:
    """Snapshot object name: the cutoff's plain decimal digits plus ``.0.csv``."""
    return F.concat(_col(cutoff).cast("long").cast("string"), F.lit(".0.csv"))


def snapshot_path(pipeline, as_of, cutoff) -> Column:
    """``<pipeline>/<as_of yyyy-MM-dd>/<cutoff>.0.csv``."""
    pipe = F.lit(pipeline) if isinstance(pipeline, str) else pipeline
    return F.concat_ws("/", pipe, F.date_format(as_date(as_of), "yyyy-MM-dd"),
                       snapshot_name(cutoff))


def pipeline_of(dag_id) -> Column:
    """Pipeline name of a scheduled job id."""
    c = _col(dag_id)
    return (F.when(c == "first_load_dag", F.lit("first_load"))
            .when(c == "daily_update_dag", F.lit("daily_update"))
            .otherwise(c))


def cutoff_epoch_value(as_of: str | _dt.date, months: int = DEFAULT_MONTHS) -> int:
    """Cutoff of one run date as a Python int, for naming files and paths."""
    d = _dt.date.fromisoformat(str(as_of)[:10]) if not isinstance(as_of, _dt.date) else as_of
    month0 = d.year * 12 + (d.month - 1) - months
    year, month = divmod(month0, 12)
    month += 1
    next_first = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - _dt.timedelta(days=1)).day
    target = _dt.date(year, month, min(d.day, last_day))
    return (target - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
