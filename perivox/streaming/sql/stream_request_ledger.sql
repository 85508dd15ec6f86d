WITH requests AS (
    SELECT
        box_id, request_id, count(DISTINCT received_at) AS deliveries,
        min(sent_at) AS sent_at, max(received_at) AS received_at
    FROM box_requests
    WHERE box_id IS NOT NULL
    GROUP BY box_id, request_id
)
SELECT
    box_id, box_id IN (SELECT box_id FROM boxes) AS is_known, count(*) AS n_requests,
    sum(deliveries)::BIGINT AS n_deliveries, max(deliveries) AS max_deliveries,
    min(sent_at) AS first_sent_at, max(received_at) AS last_received_at
FROM requests
GROUP BY box_id
