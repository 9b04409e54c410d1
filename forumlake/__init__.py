"""Spark analytics and data-lifecycle jobs for the tables of a question-and-answer forum."""

__version__ = "0.2.0"
