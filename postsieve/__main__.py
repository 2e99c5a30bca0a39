"""Entry point for ``python -m postsieve`` and ``spark-submit``."""

from postsieve.cli import main

if __name__ == "__main__":
    main()
