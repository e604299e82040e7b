"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents (or web pages); the
module `queries` applies them with production settings to stored tables.
Nothing else in the package imports this one.
"""
