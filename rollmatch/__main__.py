"""Entry point for `python -m rollmatch` and `spark-submit`."""

from rollmatch.cli import main

if __name__ == "__main__":
    main()
