"""Entry point for ``python -m pricewright.llm`` and for ``spark-submit``."""

from pricewright.llm.cli import main

if __name__ == "__main__":
    main()
