"""The default reporting calendar.

Results never depend on the wall clock. Every job takes its dates as arguments, and this module defines their
default values.
"""

from datetime import UTC, date, datetime

REPORTING_START = date(2025, 1, 1)
AS_OF = date(2025, 6, 30)
HISTORY_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)

# Input cutoffs for successive runs of the incremental jobs, before a final run on all data.
FACT_REFRESH_CUTOFFS = (
    datetime(2025, 6, 1, 12, tzinfo=UTC),
    datetime(2025, 6, 16, 12, tzinfo=UTC),
)
DIMENSION_REFRESH_DATES = (date(2025, 2, 28), date(2025, 4, 30))
PUBLISH_DATES = (date(2025, 4, 30), date(2025, 5, 31), date(2025, 6, 30))

MODEL_CHANGE_DATE = date(2025, 5, 31)
BACKFILL_START = date(2025, 5, 9)
BACKFILL_END = date(2025, 5, 14)

PREDICTED_MONTH = date(2025, 6, 1)
LEAD_SCORING_DATE = date(2025, 4, 30)
