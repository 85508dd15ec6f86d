-- uses: labelled_nodes, segment_members
SELECT
    box_id,
    level,
    node_id,
    coalesce(sum(size_nm3), 0)::DOUBLE AS size_nm3,
    coalesce(sum(area_nm2), 0)::DOUBLE AS area_nm2,
    coalesce(sum(n_points), 0)::BIGINT AS n_points,
    count(*) AS n_level2,
    count(*) FILTER (pred_label = 'axon') AS n_level2_axon,
    count(*) FILTER (pred_label = 'dendrite') AS n_level2_dendrite,
    count(*) FILTER (pred_label = 'glia') AS n_level2_glia,
    count(*) FILTER (pred_label = 'perivascular') AS n_level2_perivascular,
    count(*) FILTER (pred_label = 'soma') AS n_level2_soma,
    count(*) FILTER (pred_label = 'thick/myelin') AS n_level2_thick_myelin,
    avg(COLUMNS('_posterior'))
FROM labelled_nodes JOIN segment_members USING (level2_id)
GROUP BY box_id, level, node_id
