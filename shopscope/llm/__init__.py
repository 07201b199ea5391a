"""Preparation of training text for language models, on the documents a corpus holds."""
