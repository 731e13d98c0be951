"""Data quality audits that report problems without modifying the records."""
