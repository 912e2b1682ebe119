"""``python -m solerow.llm``: list and run the built-in corpus jobs."""

from solerow.cli import main
from solerow.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
