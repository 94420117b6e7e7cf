"""DataFrame-to-DataFrame operators: scoring, tabulation, quality checks, psychometrics."""
