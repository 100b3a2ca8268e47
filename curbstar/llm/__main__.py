"""Entry point for running the corpus CLI with ``python -m curbstar.llm`` or ``spark-submit``."""

from curbstar.llm.cli import main

if __name__ == "__main__":
    main()
