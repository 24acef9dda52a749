"""Preparation of language-model training text: main-text extraction, cleaning,
personal data, tokens, near copies, repeated passages, packing and sharding."""
