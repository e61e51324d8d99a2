"""Entry point for ``python -m tastefit`` and ``spark-submit``."""

from tastefit.cli import main

if __name__ == "__main__":
    main()
