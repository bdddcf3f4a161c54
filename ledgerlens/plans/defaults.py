"""Default parameters of the scheduled jobs.

The nightly snapshot is taken as of the last ledger month end; backfills cover
every month end of the ledger span.  Callers override any of these.
"""

import datetime as _dt

AS_OF = _dt.date(2025, 11, 30)
BACKTEST_AS_OF = _dt.date(2024, 6, 30)
HISTORY_FIRST = _dt.date(2023, 1, 31)
HISTORY_LAST = _dt.date(2025, 11, 30)
CALENDAR_FIRST = _dt.date(2023, 1, 1)
CALENDAR_LAST = _dt.date(2025, 12, 31)
TTL_DAYS = 30
QUARTERS = tuple(_dt.date(year, month, 1) for year in (2024, 2025) for month in (1, 4, 7, 10))
