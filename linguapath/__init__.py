"""Language-access analytics for a therapy service, on Spark.

Providers submit referrals, patient records and appointments every month, and often resubmit a
month. This package turns those versioned submissions into monthly reports, data quality checks,
analyses and models of how a patient's preferred language relates to their care.
"""

__version__ = "0.1.0"
