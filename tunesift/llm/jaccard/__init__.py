"""Exact Jaccard similarity join on word shingles, using R-trees of count vectors."""
