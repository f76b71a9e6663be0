"""DataFrame operators over feed lines, records and the target tables."""
