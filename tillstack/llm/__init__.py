"""Preparing text corpora for language-model training: filtering, deduplication, mixing and packing.

Every operator takes DataFrames and parameters and returns a DataFrame; `queries` applies them to
the tables of a folder with production parameters.
"""
