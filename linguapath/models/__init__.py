"""Statistical models of recovery, attendance, wait times, language and demand.

Models are trained on all eligible rows. Rows with identical features are first aggregated into
counts and the fit runs on those counts, so the cost per iteration does not grow with table size.
"""
