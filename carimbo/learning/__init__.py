"""Lightweight models that help auditors and analysts prioritize what to review."""
