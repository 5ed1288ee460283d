-- Anomalies at each threshold percentile, over distinct usable transfers.
WITH usable AS (
    SELECT DISTINCT transfer_id, protocol, file_size, transfer_time, inserted_at
    FROM transfer_log
    WHERE direction = 'send'
      AND protocol IS NOT NULL AND file_size IS NOT NULL
      AND transfer_time IS NOT NULL AND inserted_at IS NOT NULL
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
),
history AS (
    SELECT cluster, distance,
           row_number() OVER (PARTITION BY cluster ORDER BY distance) AS r,
           count(*) OVER (PARTITION BY cluster) AS n
    FROM model_distances
),
all_thresholds AS (
    SELECT cluster,
           CASE WHEN ((75 * (n + 1)) // 100) < 1 THEN min(distance)
                WHEN ((75 * (n + 1)) // 100) >= n THEN max(distance)
                ELSE max(CASE WHEN r = ((75 * (n + 1)) // 100) THEN distance END)
                     + (((75 * (n + 1)) % 100) / 100.0)
                       * (max(CASE WHEN r = ((75 * (n + 1)) // 100) + 1 THEN distance END) - max(CASE WHEN r = ((75 * (n + 1)) // 100) THEN distance END))
           END AS p75,
           CASE WHEN ((80 * (n + 1)) // 100) < 1 THEN min(distance)
                WHEN ((80 * (n + 1)) // 100) >= n THEN max(distance)
                ELSE max(CASE WHEN r = ((80 * (n + 1)) // 100) THEN distance END)
                     + (((80 * (n + 1)) % 100) / 100.0)
                       * (max(CASE WHEN r = ((80 * (n + 1)) // 100) + 1 THEN distance END) - max(CASE WHEN r = ((80 * (n + 1)) // 100) THEN distance END))
           END AS p80,
           CASE WHEN ((85 * (n + 1)) // 100) < 1 THEN min(distance)
                WHEN ((85 * (n + 1)) // 100) >= n THEN max(distance)
                ELSE max(CASE WHEN r = ((85 * (n + 1)) // 100) THEN distance END)
                     + (((85 * (n + 1)) % 100) / 100.0)
                       * (max(CASE WHEN r = ((85 * (n + 1)) // 100) + 1 THEN distance END) - max(CASE WHEN r = ((85 * (n + 1)) // 100) THEN distance END))
           END AS p85,
           CASE WHEN ((90 * (n + 1)) // 100) < 1 THEN min(distance)
                WHEN ((90 * (n + 1)) // 100) >= n THEN max(distance)
                ELSE max(CASE WHEN r = ((90 * (n + 1)) // 100) THEN distance END)
                     + (((90 * (n + 1)) % 100) / 100.0)
                       * (max(CASE WHEN r = ((90 * (n + 1)) // 100) + 1 THEN distance END) - max(CASE WHEN r = ((90 * (n + 1)) // 100) THEN distance END))
           END AS p90,
           CASE WHEN ((95 * (n + 1)) // 100) < 1 THEN min(distance)
                WHEN ((95 * (n + 1)) // 100) >= n THEN max(distance)
                ELSE max(CASE WHEN r = ((95 * (n + 1)) // 100) THEN distance END)
                     + (((95 * (n + 1)) % 100) / 100.0)
                       * (max(CASE WHEN r = ((95 * (n + 1)) // 100) + 1 THEN distance END) - max(CASE WHEN r = ((95 * (n + 1)) // 100) THEN distance END))
           END AS p95,
           CASE WHEN ((99 * (n + 1)) // 100) < 1 THEN min(distance)
                WHEN ((99 * (n + 1)) // 100) >= n THEN max(distance)
                ELSE max(CASE WHEN r = ((99 * (n + 1)) // 100) THEN distance END)
                     + (((99 * (n + 1)) % 100) / 100.0)
                       * (max(CASE WHEN r = ((99 * (n + 1)) // 100) + 1 THEN distance END) - max(CASE WHEN r = ((99 * (n + 1)) // 100) THEN distance END))
           END AS p99,
           CASE WHEN ((100 * (n + 1)) // 100) < 1 THEN min(distance)
                WHEN ((100 * (n + 1)) // 100) >= n THEN max(distance)
                ELSE max(CASE WHEN r = ((100 * (n + 1)) // 100) THEN distance END)
                     + (((100 * (n + 1)) % 100) / 100.0)
                       * (max(CASE WHEN r = ((100 * (n + 1)) // 100) + 1 THEN distance END) - max(CASE WHEN r = ((100 * (n + 1)) // 100) THEN distance END))
           END AS p100
    FROM history
    GROUP BY cluster, n
)
SELECT p, count(*) FILTER (WHERE distance > 0 AND (t IS NULL OR distance > t)) AS anomalies, count(*) AS scored
FROM (
    SELECT 75 AS p, a.distance, th.p75 AS t FROM assigned a LEFT JOIN all_thresholds th ON a.cluster = th.cluster
    UNION ALL
    SELECT 80 AS p, a.distance, th.p80 AS t FROM assigned a LEFT JOIN all_thresholds th ON a.cluster = th.cluster
    UNION ALL
    SELECT 85 AS p, a.distance, th.p85 AS t FROM assigned a LEFT JOIN all_thresholds th ON a.cluster = th.cluster
    UNION ALL
    SELECT 90 AS p, a.distance, th.p90 AS t FROM assigned a LEFT JOIN all_thresholds th ON a.cluster = th.cluster
    UNION ALL
    SELECT 95 AS p, a.distance, th.p95 AS t FROM assigned a LEFT JOIN all_thresholds th ON a.cluster = th.cluster
    UNION ALL
    SELECT 99 AS p, a.distance, th.p99 AS t FROM assigned a LEFT JOIN all_thresholds th ON a.cluster = th.cluster
    UNION ALL
    SELECT 100 AS p, a.distance, th.p100 AS t FROM assigned a LEFT JOIN all_thresholds th ON a.cluster = th.cluster
)
GROUP BY p
