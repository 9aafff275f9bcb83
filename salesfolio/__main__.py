"""Entry point for ``python -m salesfolio`` and for ``spark-submit``."""

from salesfolio.cli import main

if __name__ == "__main__":
    main()
