SELECT
    *,
    coalesce(isfinite(x) AND isfinite(y) AND isfinite(z), false) AS is_located,
    coalesce(
        len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64, false
    ) AS is_embedded
FROM embedding_points
