-- Type-6 percentiles p75 to p100 of each cluster's stored training distances.
WITH history AS (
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
SELECT c.cluster, t.p75, t.p80, t.p85, t.p90, t.p95, t.p99, t.p100
FROM model_centroids c
LEFT JOIN all_thresholds t ON c.cluster = t.cluster
