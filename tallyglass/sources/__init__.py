"""Schemas of the standard tables and the layout of job data on shared storage."""
