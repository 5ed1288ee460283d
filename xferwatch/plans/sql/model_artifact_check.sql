-- Five consistency checks over the four stored model tables.
WITH p AS (SELECT count(*) AS p FROM model_vocabulary),
k AS (SELECT count(*) AS k FROM model_centroids),
idx AS (SELECT protocol_index, count(*) AS c FROM model_vocabulary GROUP BY protocol_index),
vocab_bad AS (
    SELECT coalesce(sum(CASE WHEN protocol_index < 0 OR protocol_index >= (SELECT p FROM p) THEN c
                             WHEN c > 1 THEN c - 1 ELSE 0 END), 0) AS failing
    FROM idx
),
expected AS (
    SELECT protocol_index AS feature_index, 'protocol=' || protocol AS want FROM model_vocabulary
    UNION ALL SELECT (SELECT p FROM p), 'file_size'
    UNION ALL SELECT (SELECT p FROM p) + 1, 'transfer_time'
),
scaler AS (SELECT feature_index, count(*) AS c, min(feature) AS feature FROM model_scaler GROUP BY feature_index),
scaler_bad AS (
    SELECT count(*) FILTER (WHERE s.c IS NULL OR e.want IS NULL OR s.c > 1 OR s.feature <> e.want) AS failing
    FROM expected e FULL OUTER JOIN scaler s ON e.feature_index = s.feature_index
),
cents AS (
    SELECT cluster, count(*) AS c,
           max(CASE WHEN centroid IS NULL OR list_count(centroid) < len(centroid) THEN 1 ELSE 0 END) AS has_null,
           max(len(centroid)) AS width, min(len(centroid)) AS min_width
    FROM model_centroids GROUP BY cluster
),
cent_bad AS (
    SELECT count(*) FILTER (WHERE c > 1 OR has_null = 1 OR width <> (SELECT p FROM p) + 2
                            OR min_width <> (SELECT p FROM p) + 2
                            OR cluster < 0 OR cluster >= (SELECT k FROM k)) AS failing
    FROM cents
),
unknown AS (
    SELECT count(*) AS failing FROM model_distances
    WHERE cluster NOT IN (SELECT cluster FROM model_centroids)
),
no_history AS (
    SELECT count(*) AS failing FROM (SELECT DISTINCT cluster FROM model_centroids)
    WHERE cluster NOT IN (SELECT cluster FROM model_distances)
)
SELECT 'vocabulary_indices_dense' AS "check", failing = 0 AS ok, failing FROM vocab_bad
UNION ALL SELECT 'scaler_matches_vocabulary', failing = 0, failing FROM scaler_bad
UNION ALL SELECT 'centroid_dims_match', failing = 0, failing FROM cent_bad
UNION ALL SELECT 'history_clusters_known', failing = 0, failing FROM unknown
UNION ALL SELECT 'every_cluster_has_history', failing = 0, failing FROM no_history
