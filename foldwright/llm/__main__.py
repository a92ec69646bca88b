"""CLI entry point for the corpus jobs: ``python -m foldwright.llm <job> <data folder> [options]``."""

from foldwright.cli import main
from foldwright.llm import (
    duplicates,
    layout,
    manifest,
    passages,
    search,
    spelling,
    tokenization,
    toxicity,
    web,
)

JOB_MODULES = (
    web,
    toxicity,
    duplicates,
    passages,
    spelling,
    layout,
    manifest,
    tokenization,
    search,
)

if __name__ == "__main__":
    main(modules=JOB_MODULES)
