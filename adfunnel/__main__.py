"""CLI entry point for `python -m adfunnel` and `spark-submit adfunnel/__main__.py`."""

from adfunnel.cli import main

if __name__ == "__main__":
    main()
