"""Entry point for `python -m costweave` and `spark-submit`."""

from costweave.cli import main

if __name__ == "__main__":
    main()
