"""Health claims, doctors and their fees."""
