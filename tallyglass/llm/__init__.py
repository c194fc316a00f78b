"""Jobs that turn crawled pages and documents into a training corpus for language models."""
