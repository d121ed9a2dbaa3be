"""Batch jobs. Each reads and writes files and can be rerun; ``nightly`` runs them as a pipeline."""
