"""CLI entry point for ``python -m eventloom``."""

from eventloom.cli import main

if __name__ == "__main__":
    main()
