"""Jobs that load and repair the raw layer."""
