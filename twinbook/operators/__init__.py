"""DataFrame -> DataFrame operators: cleaning, scoping, rollups, comparison, reports."""
