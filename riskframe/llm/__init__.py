"""Operators for preparing text, embedding and web-page corpora for model training.

Each module holds one operator over DataFrames and the job that applies it to a
folder of Parquet tables. Nothing else in the library imports this package.
"""
