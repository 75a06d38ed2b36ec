"""Long-running jobs that keep tables up to date as messages and positions arrive."""
