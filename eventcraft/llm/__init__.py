"""Operators that prepare a document corpus for language-model training."""
