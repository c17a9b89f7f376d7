"""Entry point for ``python -m linguapath`` and ``spark-submit``."""

from linguapath.cli import main

if __name__ == "__main__":
    main()
