-- uses: target_pairs
SELECT * FROM target_pairs SEMI JOIN boxes USING (box_id)
