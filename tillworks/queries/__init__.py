"""Ready-made questions and jobs over a Parquet archive of the sources.

Each takes a session, the archive's folder and optionally `settings`, and returns a DataFrame. Those
that store something also take a `target` warehouse folder; without one, what they store ends with
the application.
"""

from datetime import date

# Recency is counted up to this day unless the caller names another, so results can be repeated.
REPORT_DATE = date(2025, 7, 1)
