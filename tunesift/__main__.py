"""Entry point for ``python -m tunesift`` and for ``spark-submit``."""

from tunesift.cli import main

if __name__ == "__main__":
    main()
