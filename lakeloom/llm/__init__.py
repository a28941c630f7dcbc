"""Preparing text for training: filters, deduplication, scans and tokenizing.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to stored tables. Operators take the names of the columns they read and
return rows keyed by document, so extra columns of the input never clash with
theirs. Nothing outside this subpackage imports it.
"""
