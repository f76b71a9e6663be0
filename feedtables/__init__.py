"""Spark jobs that load a JSON-lines train timetable feed into service tables.

The package turns raw feed lines (one row per line, with file and position)
into a parent ``service`` relation and a child ``service_segment`` relation,
numbers records in feed order without collecting anything to the driver, and
offers the checks, reconciliations, merges and streaming variants a data team
needs around that load.
"""

from feedtables.feed import FeedTables

__all__ = ["FeedTables"]
