-- Rows and smallest, mean and largest stored distance per cluster.
SELECT c.cluster,
       count(d.distance) AS rows,
       min(d.distance) AS min_distance,
       avg(d.distance) AS mean_distance,
       max(d.distance) AS max_distance
FROM model_centroids c
LEFT JOIN model_distances d ON c.cluster = d.cluster
GROUP BY c.cluster
