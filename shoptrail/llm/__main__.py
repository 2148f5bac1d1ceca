"""Entry point for running the corpus jobs with ``python -m shoptrail.llm`` or ``spark-submit``."""

from shoptrail.llm.jobs import main

if __name__ == "__main__":
    main()
