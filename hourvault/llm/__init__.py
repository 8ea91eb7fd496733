"""Preparing text corpora for language-model training as Spark jobs.

One module per step; ``jobs`` applies each of them to the tables of a landing
folder.  Every operator takes and returns DataFrames.
"""
