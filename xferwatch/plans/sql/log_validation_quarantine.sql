-- Outbound transfers the scorer cannot use, with the first failing check.
SELECT DISTINCT transfer_id,
       CASE WHEN inserted_at IS NULL THEN 'missing_inserted_at'
            WHEN protocol IS NULL THEN 'missing_protocol'
            WHEN file_size IS NULL THEN 'missing_file_size'
            WHEN transfer_time IS NULL THEN 'missing_transfer_time'
            ELSE 'unknown_protocol' END AS reason
FROM transfer_log
WHERE direction = 'send'
  AND (inserted_at IS NULL OR protocol IS NULL OR file_size IS NULL OR transfer_time IS NULL
       OR protocol NOT IN (SELECT protocol FROM model_vocabulary))
