"""Readers for the plant's raw tables and files, and storage for job outputs."""
