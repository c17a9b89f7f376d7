"""Structured Streaming jobs that keep tables up to date as files arrive.

Providers can send data months late, so these jobs use no watermarks and never drop late-arriving
rows. Results are independent of batch boundaries, row order and duplicate delivery.
"""
