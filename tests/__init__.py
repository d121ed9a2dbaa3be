"""Test suite for carimbo."""
