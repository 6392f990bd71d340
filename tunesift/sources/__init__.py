"""Read the catalogue from tables and delimited text, and publish results."""
