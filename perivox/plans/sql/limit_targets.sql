SELECT *, (row_number() OVER (PARTITION BY box_id ORDER BY line_no))::INTEGER AS place
FROM box_targets
WHERE box_id IS NOT NULL
QUALIFY place <= 50
