"""Entry point for ``python -m deskmetrics`` and ``spark-submit``."""

from deskmetrics.cli import main

if __name__ == "__main__":
    main()
