-- The cursor after recording a run that ended at 2026-03-26 07:00 UTC.
SELECT TIMESTAMPTZ '2026-03-26 07:00:00+00' AS insertedtime
