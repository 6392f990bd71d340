"""Score texts with a hierarchical Pitman-Yor n-gram model."""
