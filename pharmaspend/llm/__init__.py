"""Operators that clean, score, mix and encode text for language-model training."""
