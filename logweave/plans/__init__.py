"""Batch jobs, one module per log domain, each with reference SQL that states its result."""
