"""Reconciliation checks, key tests and cross-table validation."""
