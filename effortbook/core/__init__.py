"""The core layer: dimensions, facts, bridges and period snapshots."""
