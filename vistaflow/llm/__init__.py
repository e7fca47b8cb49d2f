"""Operators for preparing training data for language models: mixing, search, tokenising,
filtering, near-duplicate removal and scoring, all as jobs over Spark DataFrames."""
