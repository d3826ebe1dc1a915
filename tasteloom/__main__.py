"""CLI entry point for `python -m tasteloom` and `spark-submit tasteloom/__main__.py`."""

from tasteloom.cli import main

if __name__ == "__main__":
    main()
