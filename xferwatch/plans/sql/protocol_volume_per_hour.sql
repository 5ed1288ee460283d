-- File-size volume per hour and protocol; null durations count.
SELECT strftime(date_trunc('hour', inserted_at AT TIME ZONE 'UTC'), '%Y-%-m-%-d %-H:%-M:%-S') AS insertedat,
       protocol,
       CAST(sum(file_size) AS BIGINT) AS totaltransfer,
       min(file_size) AS mintransfer,
       max(file_size) AS maxtransfer
FROM transfer_log
WHERE direction = 'send'
  AND protocol IS NOT NULL AND file_size IS NOT NULL AND inserted_at IS NOT NULL
GROUP BY 1, 2
