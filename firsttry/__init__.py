"""Spark jobs that analyze tutoring logs and predict whether a first attempt will be correct."""

__version__ = "0.1.0"
