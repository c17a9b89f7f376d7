"""Summaries joined and aggregated once per submission version, so later runs need not reread it."""
