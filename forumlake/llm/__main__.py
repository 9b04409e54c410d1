"""Entry point for ``python -m forumlake.llm`` and for ``spark-submit``."""

from forumlake.cli import main
from forumlake.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(modules=[jobs]))
