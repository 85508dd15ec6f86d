SELECT
    box_id,
    trunc(x_min / 8) * 8 AS x_min, trunc(y_min / 8) * 8 AS y_min, trunc(z_min / 40) * 40 AS z_min,
    trunc(x_max / 8) * 8 AS x_max, trunc(y_max / 8) * 8 AS y_max, trunc(z_max / 40) * 40 AS z_max
FROM boxes
WHERE isfinite(x_min) AND isfinite(y_min) AND isfinite(z_min)
    AND isfinite(x_max) AND isfinite(y_max) AND isfinite(z_max)
