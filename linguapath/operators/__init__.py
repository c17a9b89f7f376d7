"""Reusable DataFrame transformations from which all jobs are composed."""
