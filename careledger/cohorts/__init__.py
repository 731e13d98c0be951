"""Patient-level datasets, mostly per facility, used to build the reports."""
