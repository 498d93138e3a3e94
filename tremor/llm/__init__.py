"""Preparation of text, web pages, conversations and vectors for language-model training."""
