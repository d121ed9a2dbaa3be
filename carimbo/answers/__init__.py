"""Answers that explain tax errors: per-error resolution, feedback-driven refinement and history tracking."""
