"""Entry point for ``python -m pricewright`` and for ``spark-submit``."""

from pricewright.cli import main

if __name__ == "__main__":
    main()
