"""Row-level column expressions for dates, names, case features and docket events."""
