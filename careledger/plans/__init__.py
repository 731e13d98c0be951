"""Restartable multi-stage pipelines that write their tables as each stage completes."""
