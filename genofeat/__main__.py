"""Entry point for ``python -m genofeat`` and for ``spark-submit``."""

from genofeat.cli import main

if __name__ == "__main__":
    main()
