"""Readers for the learner directory, the completions log and the feed."""

from lessonlens.sources.files import (
    read_changes,
    read_completions,
    read_feed,
    read_learners,
    read_requests,
    read_table,
)

__all__ = [
    "read_changes",
    "read_completions",
    "read_feed",
    "read_learners",
    "read_requests",
    "read_table",
]
