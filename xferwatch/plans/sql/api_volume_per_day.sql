-- File-size volume per day and api; null durations count.
SELECT strftime(date_trunc('day', inserted_at AT TIME ZONE 'UTC'), '%Y-%-m-%-d %-H:%-M:%-S') AS insertedat,
       api,
       CAST(sum(file_size) AS BIGINT) AS totaltransfer,
       min(file_size) AS mintransfer,
       max(file_size) AS maxtransfer
FROM transfer_log
WHERE direction = 'send'
  AND api IS NOT NULL AND file_size IS NOT NULL AND inserted_at IS NOT NULL
GROUP BY 1, 2
