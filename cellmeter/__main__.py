"""Entry point for `python -m cellmeter` and for `spark-submit`."""

from cellmeter.cli import main

if __name__ == "__main__":
    main()
