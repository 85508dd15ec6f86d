SELECT * FROM boxes WHERE box_id IN (SELECT box_id FROM box_requests)
