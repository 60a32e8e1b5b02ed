"""Entry point for `python -m weighbridge` and `spark-submit`."""

from weighbridge.cli import main

if __name__ == "__main__":
    main()
