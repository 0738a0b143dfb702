"""Preparation of text for training language models: dedup, filters, mixing, tokenizing."""
