"""SQL fragments shared by the reference statements of the jobs.

They restate the counting rules declaratively (DuckDB dialect) so tests can
compare each Spark plan with an independent engine.
"""

ACTIVE_SQL = """
SELECT user_id, user_name
FROM learners
WHERE lower(active_status) = 'active'
"""


def base_sql(start: str | None, end: str | None) -> str:
    """Distinct (user_id, user_name, lesson_id, completion_date) of active learners."""
    window = ""
    if start and end:
        window = f"AND c.completion_date BETWEEN DATE '{start}' AND DATE '{end}'"
    return f"""
SELECT DISTINCT c.user_id, a.user_name, c.lesson_id, c.completion_date
FROM lesson_completion c
JOIN ({ACTIVE_SQL}) a ON a.user_id = c.user_id
WHERE c.completion_date IS NOT NULL {window}
"""


def report_sql(start: str | None, end: str | None, ordered: bool = True) -> str:
    """The report's rows over a window (or every date when no window is given)."""
    order = "ORDER BY completion_date, user_name NULLS FIRST" if ordered else ""
    return f"""
SELECT user_name AS "Name",
       count(*) AS number_of_lessons_completed,
       strftime(completion_date, '%Y-%m-%d') AS "Date"
FROM ({base_sql(start, end)}) b
GROUP BY user_name, completion_date
{order}
"""
