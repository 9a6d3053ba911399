"""Preparation of text corpora for language-model training, as Spark jobs over document tables.

Every operator takes DataFrames and returns DataFrames. ``jobs`` applies each of them to the tables
of one folder; ``corpus_pipeline`` at the top of the repository chains five of them.
"""
