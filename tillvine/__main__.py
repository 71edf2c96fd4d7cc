"""Entry point for ``python -m tillvine`` and ``spark-submit``."""

from tillvine.cli import main

if __name__ == "__main__":
    main()
