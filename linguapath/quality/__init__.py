"""Data quality checks for issues that would drop, duplicate or distort rows in the reports."""
