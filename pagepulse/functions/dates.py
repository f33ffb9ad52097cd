"""Time helpers for report loads: window tokens, run stamps, minute parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text format of a load's run time as stored in ``api_query_date``.
RUN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Text format of the report's minute dimension.
MINUTE_FORMAT = "yyyyMMddHHmm"


def format_run_time(ts: Column) -> Column:
    """Run time as text to the second, the load's identity in the traffic table."""
    return F.date_format(ts, RUN_TIME_FORMAT)


def resolve_date(token: Column, run_ts: Column) -> Column:
    """Resolve a report window bound against the run time.

    ``NdaysAgo`` is the run time minus N days and ``yesterday`` minus one day,
    both keeping the time of day; a literal ``yyyy-MM-dd`` is that day at
    midnight; anything else is NULL.
    """
    # Up to 8 digits: any such offset stays inside the timestamp range.
    days_ago = F.regexp_extract(token, r"^([0-9]{1,8})daysAgo$", 1)
    return (
        F.when(days_ago != "", F.timestamp_add("DAY", -days_ago.cast("int"), run_ts))
        .when(token == "yesterday", F.timestamp_add("DAY", F.lit(-1), run_ts))
        .when(
            token.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
            F.try_to_date(token, "yyyy-MM-dd").cast("timestamp_ntz"),
        )
    )


def minute_day(minute_text: Column) -> Column:
    """Date of a ``yyyyMMddHHmm`` minute; NULL when the text does not parse."""
    parsed = F.try_to_timestamp(minute_text, F.lit(MINUTE_FORMAT))
    return F.when(parsed.isNotNull(), F.try_to_date(F.substring(minute_text, 1, 8), "yyyyMMdd"))
