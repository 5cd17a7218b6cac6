"""Preparation of training text: de-duplication, extraction, filtering, mixing.

Operators take and return DataFrames with a text column. They work on whole
texts and on every row; a null text counts as an empty one. Unless an operator
says otherwise, rows are told apart by their text, so repeated or null ids do
no harm, all input columns come back unchanged, and an input column that has
the name of a result column is replaced by it.
"""
