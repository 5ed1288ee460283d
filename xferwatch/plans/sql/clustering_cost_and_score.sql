-- Cost and mean distance of the training window to the stored centroids.
WITH usable AS (
    SELECT transfer_id, protocol, file_size, transfer_time, inserted_at
    FROM transfer_log
    WHERE direction = 'send'
      AND protocol IS NOT NULL AND file_size IS NOT NULL
      AND transfer_time IS NOT NULL AND inserted_at IS NOT NULL
      AND inserted_at < TIMESTAMPTZ '2026-03-22 00:00:00+00'
),
vocab_size AS (
    SELECT count(*) AS p FROM model_vocabulary
),
scaler AS (
    SELECT list(mean ORDER BY feature_index) AS means,
           list(stdev ORDER BY feature_index) AS sds
    FROM model_scaler
),
centres AS (
    SELECT list(cluster ORDER BY cluster) AS ids,
           list(centroid ORDER BY cluster) AS cs
    FROM model_centroids
),
features AS (
    SELECT u.*,
           v.protocol_index IS NULL AS unknown_protocol,
           list_transform(range(s.p), lambda i: CASE WHEN i = v.protocol_index THEN 1.0 ELSE 0.0 END)
               || [CAST(u.file_size AS DOUBLE), u.transfer_time] AS x
    FROM usable u
    LEFT JOIN model_vocabulary v ON u.protocol = v.protocol, vocab_size s
),
standardized AS (
    SELECT f.*,
           list_transform(range(len(f.x)), lambda i:
               CASE WHEN sc.sds[i + 1] > 0 THEN (f.x[i + 1] - sc.means[i + 1]) / sc.sds[i + 1]
                    ELSE f.x[i + 1] - sc.means[i + 1] END) AS z
    FROM features f, scaler sc
),
distances AS (
    SELECT s.*, c.ids,
           list_transform(c.cs, lambda ctr:
               list_sum(list_transform(range(len(s.z)), lambda i: (s.z[i + 1] - ctr[i + 1]) * (s.z[i + 1] - ctr[i + 1]))))
               AS d2s
    FROM standardized s, centres c
),
assigned AS (
    SELECT d.*,
           d.ids[list_position(d.d2s, list_min(d.d2s))] AS cluster,
           sqrt(list_min(d.d2s)) AS distance
    FROM distances d
)
SELECT count(*) AS n, sum(distance * distance) AS cost, avg(distance) AS score
FROM assigned
