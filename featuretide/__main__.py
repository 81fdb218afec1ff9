"""The entry point for ``python -m featuretide`` and ``spark-submit``."""

from featuretide.cli import main

if __name__ == "__main__":
    main()
