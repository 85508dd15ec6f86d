SELECT
    date_trunc('hour', sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(DISTINCT request_id) AS n_requests,
    count(DISTINCT box_id) AS n_boxes,
    count(DISTINCT request_id) FILTER (received_at > sent_at + INTERVAL 3 HOURS) AS n_overdue
FROM box_requests
GROUP BY ALL
