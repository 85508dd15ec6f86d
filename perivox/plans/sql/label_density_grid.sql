-- uses: embedded_points, predict_posteriors
SELECT
    cell_nm,
    floor(x / cell_nm)::BIGINT AS cell_x,
    floor(y / cell_nm)::BIGINT AS cell_y,
    floor(z / cell_nm)::BIGINT AS cell_z,
    pred_label,
    count(*) AS n_points,
    count(DISTINCT root_id) AS n_roots,
    avg(greatest(*COLUMNS('_posterior'))) AS mean_confidence
FROM embedded_points JOIN predict_posteriors USING (point_id, root_id),
    (SELECT unnest([10000, 40000, 160000]) AS cell_nm)
WHERE is_located
GROUP BY ALL
