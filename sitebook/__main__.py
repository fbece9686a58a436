"""Entry point for `python -m sitebook` and for spark-submit."""

from sitebook.cli import main

if __name__ == "__main__":
    main()
