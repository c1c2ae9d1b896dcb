"""Statistical models fitted on the hourly fact table."""
