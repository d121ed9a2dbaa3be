"""Incremental versions of the jobs. Each consumes streaming DataFrames, updates its tables and survives restarts.

Fiscal documents and ratings can arrive months late and must still be processed, so no job sets a watermark.
"""
