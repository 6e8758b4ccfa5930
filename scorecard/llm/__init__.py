"""Preparation of text corpora for training language models.

Each module holds one operator with its own interface. ``reports`` applies the
operators to the tables of a data folder and returns one row per document.
"""
