"""Entry point for ``python -m tallyproof`` and for ``spark-submit``."""

from tallyproof.cli import main

if __name__ == "__main__":
    main()
