-- Distinct training protocols numbered in code-point order, with row counts.
WITH training AS (
    SELECT protocol, file_size, transfer_time
    FROM transfer_log
    WHERE direction = 'send'
      AND protocol IS NOT NULL AND file_size IS NOT NULL
      AND transfer_time IS NOT NULL AND inserted_at IS NOT NULL
      AND inserted_at < TIMESTAMPTZ '2026-03-22 00:00:00+00'
)
SELECT protocol,
       CAST(row_number() OVER (ORDER BY protocol) - 1 AS INTEGER) AS protocol_index,
       count(*) AS rows
FROM training
GROUP BY protocol
