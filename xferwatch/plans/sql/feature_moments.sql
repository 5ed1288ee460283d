-- Count, mean and population deviation of each training feature.
WITH training AS (
    SELECT protocol, file_size, transfer_time
    FROM transfer_log
    WHERE direction = 'send'
      AND protocol IS NOT NULL AND file_size IS NOT NULL
      AND transfer_time IS NOT NULL AND inserted_at IS NOT NULL
      AND inserted_at < TIMESTAMPTZ '2026-03-22 00:00:00+00'
),
vocab AS (
    SELECT protocol, CAST(row_number() OVER (ORDER BY protocol) - 1 AS INTEGER) AS i
    FROM (SELECT DISTINCT protocol FROM training)
),
columns AS (
    SELECT v.i AS feature_index, 'protocol=' || v.protocol AS feature,
           CASE WHEN t.protocol = v.protocol THEN 1.0 ELSE 0.0 END AS x
    FROM training t, vocab v
    UNION ALL
    SELECT (SELECT count(*) FROM vocab), 'file_size', CAST(file_size AS DOUBLE) FROM training
    UNION ALL
    SELECT (SELECT count(*) FROM vocab) + 1, 'transfer_time', transfer_time FROM training
)
SELECT CAST(feature_index AS INTEGER) AS feature_index, feature,
       count(*) AS n, avg(x) AS mean, stddev_pop(x) AS stdev
FROM columns
GROUP BY feature_index, feature
