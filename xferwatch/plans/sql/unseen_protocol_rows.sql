-- Outbound protocol values the stored vocabulary lacks.
SELECT protocol,
       count(*) AS rows,
       min(inserted_at) AS first_seen,
       max(inserted_at) AS last_seen
FROM transfer_log
WHERE direction = 'send'
  AND protocol IS NOT NULL
  AND protocol NOT IN (SELECT protocol FROM model_vocabulary)
GROUP BY protocol
