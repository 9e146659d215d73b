"""Command-line entry point."""

from brakesight.cli import main

if __name__ == "__main__":
    main()
