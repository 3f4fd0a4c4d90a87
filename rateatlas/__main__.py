"""Entry point for ``python -m rateatlas`` and ``spark-submit``."""

from rateatlas.cli import main

if __name__ == "__main__":
    main()
