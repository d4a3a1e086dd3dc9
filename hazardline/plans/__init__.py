"""Batch jobs that read sources or stored tables and publish their results to a workspace."""
