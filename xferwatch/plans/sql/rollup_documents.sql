-- The three per-second rollup views of peak traffic in one document layout.
WITH outbound AS (
    SELECT * FROM spike_log WHERE direction = 'send' AND inserted_at IS NOT NULL
)
SELECT 'transferstats' AS view,
       strftime(date_trunc('second', inserted_at AT TIME ZONE 'UTC'), '%Y-%-m-%-d %-H:%-M:%-S') AS insertedat,
       protocol,
       CAST(NULL AS VARCHAR) AS api,
       file_size AS filesize,
       list_sort(list(transfer_time))[(count(*) * 50) // 100 + 1] AS percentile50,
       list_sort(list(transfer_time))[(count(*) * 90) // 100 + 1] AS percentile90,
       list_sort(list(transfer_time))[(count(*) * 99) // 100 + 1] AS percentile99,
       CAST(NULL AS BIGINT) AS totaltransfer,
       CAST(NULL AS BIGINT) AS mintransfer,
       CAST(NULL AS BIGINT) AS maxtransfer
FROM outbound
WHERE protocol IS NOT NULL AND file_size IS NOT NULL AND transfer_time IS NOT NULL
GROUP BY 2, 3, 5
UNION ALL
SELECT 'protocolview', strftime(date_trunc('second', inserted_at AT TIME ZONE 'UTC'), '%Y-%-m-%-d %-H:%-M:%-S'), protocol, NULL, NULL, NULL, NULL, NULL,
       CAST(sum(file_size) AS BIGINT), min(file_size), max(file_size)
FROM outbound
WHERE protocol IS NOT NULL AND file_size IS NOT NULL
GROUP BY 2, 3
UNION ALL
SELECT 'apiview', strftime(date_trunc('second', inserted_at AT TIME ZONE 'UTC'), '%Y-%-m-%-d %-H:%-M:%-S'), NULL, api, NULL, NULL, NULL, NULL,
       CAST(sum(file_size) AS BIGINT), min(file_size), max(file_size)
FROM outbound
WHERE api IS NOT NULL AND file_size IS NOT NULL
GROUP BY 2, 4
