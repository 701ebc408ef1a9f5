"""Dashboards, exports and ad hoc queries."""
