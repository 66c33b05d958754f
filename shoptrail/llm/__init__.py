"""Preparation of text, page and embedding corpora for training language models."""
