-- The typed columns of every distinct transfer, with its insert date.
SELECT DISTINCT transfer_id, direction, protocol, file_size, transfer_time, api, inserted_at,
       CAST(inserted_at AT TIME ZONE 'UTC' AS DATE) AS insert_date
FROM transfer_log
