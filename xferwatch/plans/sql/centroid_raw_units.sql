-- Each stored centroid in raw units with its dominant protocol.
WITH scaler AS (
    SELECT list(mean ORDER BY feature_index) AS means,
           list(stdev ORDER BY feature_index) AS sds
    FROM model_scaler
),
vocab_size AS (
    SELECT count(*) AS p FROM model_vocabulary
),
raw AS (
    SELECT c.cluster,
           list_transform(range(len(c.centroid)), lambda i:
               CASE WHEN s.sds[i + 1] > 0 THEN c.centroid[i + 1] * s.sds[i + 1] + s.means[i + 1]
                    ELSE c.centroid[i + 1] + s.means[i + 1] END) AS raw
    FROM model_centroids c, scaler s
)
SELECT r.cluster,
       r.raw,
       r.raw[v.p + 1] AS file_size,
       r.raw[v.p + 2] AS transfer_time,
       (SELECT protocol FROM model_vocabulary
        ORDER BY r.raw[protocol_index + 1] DESC, protocol_index LIMIT 1) AS dominant_protocol
FROM raw r, vocab_size v
