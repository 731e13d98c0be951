"""Simple extracts for ad-hoc analysis and for tracing report figures back to their source rows."""
