"""DataFrame -> DataFrame operators: events, alignment, attention, series, checks."""
