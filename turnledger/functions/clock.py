"""UTC calendar arithmetic on epoch microseconds, independent of the session's time zone.

Arguments are column names or SQL expressions.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Hot groups are cut into slices of this width: a year has about 100,000 of them, few enough for
# one task to order, and a session that holds a third of the log is spread over all of them.
TIME_BUCKET_WIDTH = timedelta(minutes=5)


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def time_bucket_sql(time: str, width: timedelta = TIME_BUCKET_WIDTH) -> str:
    return f"((unix_micros({time}) - pmod(unix_micros({time}), {to_micros(width)})) DIV {to_micros(width)})"


def time_bucket(time: str, width: timedelta = TIME_BUCKET_WIDTH) -> Column:
    """The number of the slice, counted from the epoch, in which an instant lies."""
    return expr(time_bucket_sql(time, width))


def millis_between_sql(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) DIV 1000)"


def millis_between(start: str, end: str) -> Column:
    """Whole milliseconds from ``start`` to ``end``, cut toward zero."""
    return expr(millis_between_sql(start, end))


def shift_timestamp(time: str, span: timedelta) -> Column:
    """An instant moved by elapsed time. Adding an interval of days would follow the local clock."""
    return expr(f"timestamp_micros(unix_micros({time}) + {to_micros(span)})")


def utc_date(time: str) -> Column:
    return expr(f"date_from_unix_date(CAST({time_bucket_sql(time, DAY)} AS INT))")


def in_utc_date_range(time: str, first: date | None, last: date | None) -> Column:
    """Whether an instant lies in a run of days that may be open at either end, in a form that reaches the files."""
    since = f"{time} >= TIMESTAMP '{first} 00:00:00Z'" if first else "true"
    until = f"{time} <= TIMESTAMP '{last} 23:59:59.999999Z'" if last else "true"
    return expr(f"{since} AND {until}")


def utc_hour(time: str) -> Column:
    """The start of the UTC hour."""
    return expr(f"timestamp_micros({time_bucket_sql(time, HOUR)} * {to_micros(HOUR)})")
