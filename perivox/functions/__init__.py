"""Column expressions for positions, embeddings, labels and deterministic random numbers."""
