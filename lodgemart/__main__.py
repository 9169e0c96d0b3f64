"""Entry point for ``python -m lodgemart`` and ``spark-submit``."""

from lodgemart.cli import main

if __name__ == "__main__":
    main()
