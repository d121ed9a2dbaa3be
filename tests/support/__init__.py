"""Test data builders, comparison helpers, and simple, unoptimized reference implementations of the jobs."""
