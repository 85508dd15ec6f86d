-- uses: current_nodes
SELECT * FROM current_nodes WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
