"""Entry point for ``python -m scaletrend`` and ``spark-submit``."""

from scaletrend.cli import main

if __name__ == "__main__":
    main()
