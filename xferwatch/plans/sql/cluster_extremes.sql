-- Ten largest and ten smallest stored distances per cluster, with its size.
SELECT cluster, "end", rank, distance, cluster_rows
FROM (
    SELECT cluster, 'largest' AS "end", distance,
           row_number() OVER (PARTITION BY cluster ORDER BY distance DESC) AS rank,
           count(*) OVER (PARTITION BY cluster) AS cluster_rows
    FROM model_distances
    UNION ALL
    SELECT cluster, 'smallest' AS "end", distance,
           row_number() OVER (PARTITION BY cluster ORDER BY distance) AS rank,
           count(*) OVER (PARTITION BY cluster) AS cluster_rows
    FROM model_distances
)
WHERE rank <= 10
