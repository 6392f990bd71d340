"""Deduplication of long repeated passages using suffix arrays built by induced sorting."""
