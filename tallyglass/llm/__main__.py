"""CLI for the corpus jobs: ``python -m tallyglass.llm --help``."""

from tallyglass.__main__ import main
from tallyglass.llm import (
    collocations,
    contamination,
    exact_duplicates,
    licences,
    main_text,
    manifests,
    near_duplicates,
    pseudonyms,
    quality,
    repeated_spans,
    tokens,
    web_archives,
)

JOB_MODULES = (
    web_archives,
    main_text,
    licences,
    quality,
    exact_duplicates,
    near_duplicates,
    repeated_spans,
    contamination,
    pseudonyms,
    collocations,
    tokens,
    manifests,
)

if __name__ == "__main__":
    main(modules=JOB_MODULES)
