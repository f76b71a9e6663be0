"""Lenient year-month-day parsing, as the feed's producers wrote dates.

Text is optional blanks or tabs, then three digit groups separated by
hyphens, with anything after ignored.  Out-of-range fields roll over:
the result is y-01-01 plus (m - 1) months plus (d - 1) days, so 2026-06-31
is 2026-07-01 and 2026-13-01 is 2027-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading blanks or tabs, then y-m-d digit groups; the rest is ignored.
DATE_PATTERN = r"^[ \t]*([0-9]+)-([0-9]+)-([0-9]+)"


def lenient_date(text: Column) -> Column:
    """Parse ``text`` leniently; NULL when it does not match."""
    matched = F.regexp_like(text, F.lit(DATE_PATTERN))
    y = F.regexp_extract(text, DATE_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(text, DATE_PATTERN, 2).try_cast("int")
    d = F.regexp_extract(text, DATE_PATTERN, 3).try_cast("int")
    in_range = y.between(1, 9999) & m.isNotNull() & d.isNotNull()
    start = F.make_date(F.when(in_range, y), F.lit(1), F.lit(1))
    return F.when(
        matched & in_range,
        F.date_add(F.add_months(start, m - F.lit(1)), d - F.lit(1)),
    )


def required_date(text: Column, message: Column) -> Column:
    """As :func:`lenient_date`, but a missing or unparseable text raises."""
    return F.coalesce(lenient_date(text), F.raise_error(message))
