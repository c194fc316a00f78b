"""Shared algorithms that keep partitions balanced under key skew."""
