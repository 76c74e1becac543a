"""Entry point for ``python -m boxmine`` and for ``spark-submit``."""

from boxmine.cli import main

if __name__ == "__main__":
    main()
