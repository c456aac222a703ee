"""CLI entry point for the corpus jobs: ``python -m roadledger.llm --list``."""

from roadledger.cli import main

if __name__ == "__main__":
    main(packages=["roadledger.llm"])
