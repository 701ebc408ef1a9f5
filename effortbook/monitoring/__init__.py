"""Health reports and alerts for scheduled jobs."""
