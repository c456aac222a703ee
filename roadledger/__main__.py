"""Entry point for ``python -m roadledger`` and ``spark-submit``."""

from roadledger.cli import main

if __name__ == "__main__":
    main()
