"""Parsing and versioning of user-uploaded files."""
