"""Context-aware toxicity scoring based on fuzzy lexicon matching."""
