"""Reports for clinic staff and analysts."""
