-- uses: labelled_nodes
SELECT * FROM labelled_nodes SEMI JOIN box_requests USING (box_id)
