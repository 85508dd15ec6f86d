-- uses: sample_population, palette
SELECT * FROM sample_population LEFT JOIN palette USING (label)
