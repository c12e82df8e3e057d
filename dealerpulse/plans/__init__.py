"""End-to-end jobs composed from the operators: the scheduled KPI run, profile
and brief stores, and history backfill."""
