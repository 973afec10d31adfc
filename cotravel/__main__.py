"""Entry point for ``python -m cotravel`` and ``spark-submit``."""

from cotravel.cli import main

if __name__ == "__main__":
    main()
