-- uses: label_summary, palette
-- The job's result also has the randomly drawn `sample_ids`.
SELECT
    box_id,
    label,
    count(*) AS n_segments,
    least(count(*), 10000) AS n_listed,
    least(count(*) FILTER (level = 'level6'), 200) AS n_sampled,
    color,
    [x_min, y_min, z_min] AS corner_min,
    [x_max, y_max, z_max] AS corner_max
FROM label_summary JOIN palette USING (label) JOIN boxes USING (box_id)
GROUP BY ALL
