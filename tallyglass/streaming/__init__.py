"""Restartable Structured Streaming jobs. `sql/` defines their expected final results for the tests."""
