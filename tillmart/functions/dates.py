"""Invoice timestamp parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.functions.columns import to_column

# Year formats in point-of-sale data, most common first, with the century prefix each one omits.
YEAR_PATTERNS = (
    (r"[0-6]\d", "20"),
    (r"(?!0000)\d{4}", ""),
    (r"[7-9]\d", "19"),
)
ISO_REWRITES = [
    (rf"\A *(\d\d?)/(\d\d?)/({year}) (\d\d?:\d\d?) *\z", f"{century}$3-$1-$2 $4")
    for year, century in YEAR_PATTERNS
]


def invoice_time(text: Column | str) -> Column:
    """Parse ``month/day/year hour:minute`` as ``timestamp_ntz``, returning null if invalid.

    Spark's ``yy`` pattern maps every two-digit year to 2000-2099, so the text is rewritten in
    ISO order with its century and then cast, which is also faster than using a formatter.
    """
    text = to_column(text)
    candidates = [
        F.nullif(F.regexp_replace(text, *rewrite), text) for rewrite in ISO_REWRITES
    ]
    return F.coalesce(*candidates).try_cast("timestamp_ntz")


def start_of_month(timestamp: Column | str) -> Column:
    """Return the first day of the month for a ``timestamp_ntz``."""
    return F.trunc(to_column(timestamp).cast("date"), "month")


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(to_column(date).cast("string"), 1, 7)


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hours(num_hours: int) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return F.make_dt_interval(hours=F.lit(num_hours))


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = to_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))
