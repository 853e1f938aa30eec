"""Entry point for ``python -m coverbook`` and ``spark-submit``."""

from coverbook.cli import main

if __name__ == "__main__":
    main()
