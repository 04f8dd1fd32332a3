"""Entry point for `python -m geotopics` and spark-submit."""

from geotopics.cli import main

if __name__ == "__main__":
    main()
