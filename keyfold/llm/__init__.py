"""Preparing text for training language models: scanning, filtering, deduplicating, tokenizing."""
