-- Each stored centroid with its width, the vocabulary size and its history rows.
SELECT c.cluster,
       c.centroid,
       CAST(len(c.centroid) AS INTEGER) AS dims,
       CAST((SELECT count(*) FROM model_vocabulary) AS INTEGER) AS vocabulary_size,
       (SELECT count(*) FROM model_distances d WHERE d.cluster = c.cluster) AS history_rows
FROM model_centroids c
