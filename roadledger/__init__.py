"""Validation, workflows, reports and streaming jobs for road-freight records, on Apache Spark.

Every job is a function that takes a Spark session and a data directory and returns a DataFrame.
Run ``python -m roadledger --list`` to list the jobs.
"""

from roadledger.policy import Policy
from roadledger.session import build_session
from roadledger.sources.dataset import Dataset
from roadledger.sources.output import Changes, Output

__all__ = ["Changes", "Dataset", "Output", "Policy", "build_session"]
