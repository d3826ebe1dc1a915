"""Run a corpus job with `python -m tasteloom.llm JOB FOLDER`."""

from tasteloom.cli import main
from tasteloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
