-- uses: current_nodes
WITH compared AS (
    SELECT
        level2_id,
        CASE
            WHEN o.root_id IS NULL THEN 'added' WHEN n.root_id IS NULL THEN 'removed' ELSE 'changed'
        END AS change_kind,
        list_filter([
            if(o.root_id IS DISTINCT FROM n.root_id, 'root_id', NULL),
            if(o.x IS DISTINCT FROM n.x, 'x', NULL),
            if(o.y IS DISTINCT FROM n.y, 'y', NULL),
            if(o.z IS DISTINCT FROM n.z, 'z', NULL),
            if(o.size_nm3 IS DISTINCT FROM n.size_nm3, 'size_nm3', NULL),
            if(o.area_nm2 IS DISTINCT FROM n.area_nm2, 'area_nm2', NULL)
        ], lambda name: name IS NOT NULL) AS differing,
        o.root_id AS old_root_id,
        n.root_id AS new_root_id
    FROM (SELECT DISTINCT * FROM level2_nodes WHERE version = 943) o
    FULL JOIN current_nodes n USING (level2_id)
)
SELECT
    level2_id, change_kind, if(change_kind = 'changed', differing, []) AS changed_columns,
    old_root_id, new_root_id
FROM compared
WHERE len(differing) > 0
