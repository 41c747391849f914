"""Preparation of LLM training data from raw pages, transcripts and documents.

Operators take and return DataFrames. Row-level operators add their columns to the input, replace
input columns of the same names, and never shuffle text. Nothing else in feedmill depends on this
package.
"""
