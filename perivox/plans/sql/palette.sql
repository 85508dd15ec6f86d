SELECT *
FROM (
    VALUES ('dendrite', '#1f77b4'), ('axon', '#ff7f0e'), ('glia', '#2ca02c'),
        ('perivascular', '#d62728'), ('soma', '#9467bd'), ('thick/myelin', '#8c564b')
) AS colors (label, color)
