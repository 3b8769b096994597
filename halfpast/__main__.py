"""CLI entry point for ``python -m halfpast``."""

from halfpast.cli import main

if __name__ == "__main__":
    main()
