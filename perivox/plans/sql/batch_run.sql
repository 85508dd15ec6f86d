-- uses: store_features, label_summary
SELECT
    *,
    (SELECT count(*) FROM label_summary WHERE box_id = b.box_id) AS n_segments,
    (SELECT count(DISTINCT label) FROM label_summary WHERE box_id = b.box_id) AS n_documents
FROM store_features b
