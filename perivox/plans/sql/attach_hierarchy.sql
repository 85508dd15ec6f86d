-- uses: labelled_nodes
SELECT
    box_id, level2_id, level4_id, level6_id, root_id, pred_label,
    pred_label IS NOT DISTINCT FROM 'axon' AS is_axon,
    pred_label IS NOT DISTINCT FROM 'dendrite' AS is_dendrite,
    pred_label IS NOT DISTINCT FROM 'glia' AS is_glia,
    pred_label IS NOT DISTINCT FROM 'perivascular' AS is_perivascular,
    pred_label IS NOT DISTINCT FROM 'soma' AS is_soma,
    pred_label IS NOT DISTINCT FROM 'thick/myelin' AS is_thick_myelin
FROM labelled_nodes LEFT JOIN node_ancestors USING (level2_id)
