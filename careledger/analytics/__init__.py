"""Programme monitoring over the pooled records: adherence, retention, caseloads and flows."""
