"""Operators that prepare text, web pages and vectors for language-model training.

Every operator takes DataFrames and returns DataFrames or column expressions. Operators read
only the columns they are told to read, so further columns of any name pass through or are
left aside without clashes.
"""
