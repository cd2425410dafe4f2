"""Default dates for the predefined queries.

Transformations never read the system clock. Jobs take dates as arguments, so runs are reproducible.
"""

from datetime import date, datetime, timezone

# As-of date for reports and marts.
REPORT_DATE = date(2024, 1, 31)

# The feeds cover one week: the snapshot is taken at the start and rows are loaded at the end.
SNAPSHOT_TIME = datetime(2024, 1, 28, tzinfo=timezone.utc)
RESTORE_TIME = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)
LOAD_TIME = datetime(2024, 2, 4, tzinfo=timezone.utc)

# Inclusive data cutoff for the churn model, and target month for the usage forecast.
PREDICTION_CUTOFF = date(2023, 10, 31)
FORECAST_MONTH = date(2023, 12, 1)
