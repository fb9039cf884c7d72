"""Batch and streaming data pipelines on PySpark.

``functions``, ``operators``, ``sources``, ``streaming`` and ``plans`` are the building blocks.
``llm`` prepares text corpora, and each remaining package holds the jobs and reports for one domain.
"""

from lakeloom.session import build_session, configure

__all__ = ["build_session", "configure"]
