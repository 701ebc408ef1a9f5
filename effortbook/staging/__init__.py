"""Staging layer: the latest version of each record, with typed columns and parsed JSON."""
