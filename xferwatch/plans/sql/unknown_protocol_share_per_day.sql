-- Per day, distinct usable outbound transfers with a protocol outside the stored vocabulary.
WITH usable AS (
    SELECT DISTINCT transfer_id, protocol, inserted_at
    FROM transfer_log
    WHERE direction = 'send'
      AND protocol IS NOT NULL AND file_size IS NOT NULL
      AND transfer_time IS NOT NULL AND inserted_at IS NOT NULL
)
SELECT strftime(inserted_at AT TIME ZONE 'UTC', '%Y-%-m-%-d') AS day,
       count(*) AS scored,
       count(*) FILTER (WHERE protocol NOT IN (SELECT protocol FROM model_vocabulary)) AS unknown_protocol,
       count(*) FILTER (WHERE protocol NOT IN (SELECT protocol FROM model_vocabulary)) / count(*) AS unknown_share
FROM usable
GROUP BY 1
