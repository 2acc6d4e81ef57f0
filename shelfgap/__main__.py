"""Entry point for ``python -m shelfgap`` and ``spark-submit``."""

from shelfgap.cli import main

if __name__ == "__main__":
    main()
