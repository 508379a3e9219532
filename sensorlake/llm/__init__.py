"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages, vectors or
conversations; ``queries`` binds them to the tables of a folder.
"""
