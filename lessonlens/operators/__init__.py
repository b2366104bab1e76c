"""DataFrame -> DataFrame operators behind every report job."""

from lessonlens.operators.counting import (
    as_report,
    base_completions,
    distinct_completions,
    learner_day_counts,
    lessons_per_day,
    name_day_counts,
    order_report,
)
from lessonlens.operators.dedup import distinct_rows, latest_by, latest_completions
from lessonlens.operators.filters import (
    active_learners,
    complete_completions,
    completions_in_range,
    invalid_completions,
)
from lessonlens.operators.joins import not_in_directory, of_learners, with_names
from lessonlens.operators.ranking import top_k_with_ties

__all__ = [
    "active_learners",
    "as_report",
    "base_completions",
    "complete_completions",
    "completions_in_range",
    "distinct_completions",
    "distinct_rows",
    "invalid_completions",
    "latest_by",
    "latest_completions",
    "learner_day_counts",
    "lessons_per_day",
    "name_day_counts",
    "not_in_directory",
    "of_learners",
    "order_report",
    "top_k_with_ties",
    "with_names",
]
