"""CLI entry point for ``python -m cradlewatch`` and ``spark-submit``."""

from cradlewatch.cli import main

if __name__ == "__main__":
    main()
