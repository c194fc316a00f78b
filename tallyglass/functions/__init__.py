"""Small helpers for column names and text values."""
