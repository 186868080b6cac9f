"""Data ingestion, record management and analytics for a school whose students peer-review each other's work."""
