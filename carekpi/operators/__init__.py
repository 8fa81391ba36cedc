"""DataFrame -> DataFrame operators: cleaning, aggregates, trends, reports and diagnostics."""
