"""Batch jobs on a corpus of plain-text books.

Tokens are space-delimited. Cleaning lowercases them and drops empty tokens, stop words and
standalone punctuation. It does not strip characters from a token, so ``end.`` differs from ``end``.
Words sort in code-point order.
"""
