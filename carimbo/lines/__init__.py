"""Maintenance, audits and tax summaries for the line item table.

Retried runs may have appended duplicate rows. Unless a function says otherwise, rows are deduplicated on
all columns.
"""
