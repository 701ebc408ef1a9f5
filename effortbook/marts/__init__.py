"""The mart layer: effort allocation, finance and timesheet compliance."""
