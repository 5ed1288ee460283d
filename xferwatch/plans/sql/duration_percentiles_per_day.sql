-- Floor-rank duration percentiles per day, protocol and exact file size.
SELECT strftime(date_trunc('day', inserted_at AT TIME ZONE 'UTC'), '%Y-%-m-%-d %-H:%-M:%-S') AS insertedat,
       protocol,
       file_size AS filesize,
       list_sort(list(transfer_time))[(count(*) * 50) // 100 + 1] AS percentile50,
       list_sort(list(transfer_time))[(count(*) * 90) // 100 + 1] AS percentile90,
       list_sort(list(transfer_time))[(count(*) * 99) // 100 + 1] AS percentile99
FROM transfer_log
WHERE direction = 'send'
  AND protocol IS NOT NULL AND file_size IS NOT NULL
  AND transfer_time IS NOT NULL AND inserted_at IS NOT NULL
GROUP BY 1, 2, 3
