"""Entry point for `python -m viewrec <job> ...`. Can also be run as a script with `spark-submit`."""

from viewrec.cli import main

if __name__ == "__main__":
    main()
