-- Earliest insert time over all rows, and how many rows have one.
SELECT min(inserted_at) AS first_inserted_at,
       count(inserted_at) AS rows_seen
FROM transfer_log
