"""Operators for preparing language-model training text: tokens, shards, duplicates, personal data, packing."""
