"""Entry point for `python -m gatehouse` and `spark-submit`."""

from gatehouse.cli import main

if __name__ == "__main__":
    main()
