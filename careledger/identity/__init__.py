"""Record linkage and deduplication of patient records in pooled data."""
