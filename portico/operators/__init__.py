"""DataFrame -> DataFrame operators: conforming, gold roll-ups, reports, quality checks."""
