"""CLI entry point for `python -m skycurves`, or for passing this file to spark-submit."""

from skycurves.cli import main

if __name__ == "__main__":
    main()
