"""Test suite for effortbook."""
