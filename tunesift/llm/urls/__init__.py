"""URL classification with rules and gradient-boosted trees, using only built-in Spark functions."""
