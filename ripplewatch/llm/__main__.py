"""Command-line entry point for the corpus jobs."""

from ripplewatch.cli import main
from ripplewatch.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
