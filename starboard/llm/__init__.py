"""Preparing text corpora for language-model training.

One module per job, each with a general operator (a DataFrame in, a DataFrame out)
and a thin query that runs it over the corpus tables of a data folder. Nothing
outside this package imports it.
"""
