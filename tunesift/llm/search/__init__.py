"""Top-k inner product search: approximate with LSH, exact with an inverted index."""
