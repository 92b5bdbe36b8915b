"""Entry point for running the corpus jobs with ``python -m furlong.llm`` or ``spark-submit``."""

from furlong.llm.cli import main

if __name__ == "__main__":
    main()
