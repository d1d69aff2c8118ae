"""Payment-operations reporting on Spark.

Reports over a payment processor's tables (payments, merchants, back-office
adjustments, bank balance observations and exported amounts): daily rollups,
balance snapshots, fee revenue, conversion and failure rates, withdrawal
statistics and the per-merchant indicator board, plus the table sinks and
Structured Streaming jobs that keep them published.

Every report is a function from DataFrames to a lazy DataFrame; nothing is
collected to the driver.
"""

__version__ = "0.1.0"
