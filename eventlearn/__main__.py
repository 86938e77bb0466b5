"""Run a job with ``python -m eventlearn JOB ARGUMENTS``, or by passing this file to ``spark-submit``."""

from eventlearn.cli import main

if __name__ == "__main__":
    main()
