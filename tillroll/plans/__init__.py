"""Batch jobs that orchestrate operators and reports and write their outputs."""
