"""Flatten XML documents into line item rows and report on the landing folder."""
