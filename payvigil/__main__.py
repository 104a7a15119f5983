"""Entry point for ``python -m payvigil`` and for ``spark-submit``."""

from payvigil.cli import main

if __name__ == "__main__":
    main()
