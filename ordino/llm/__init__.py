"""Preparation of text corpora for language-model training.

Each module holds one operation over a DataFrame of documents (or pages).
Text is processed whole; missing text counts as empty.
"""
