"""lessonlens: daily lesson-activity reporting on Spark.

The package turns a learner directory and a log of lesson completions into
the daily "lessons completed per learner name and day" report, plus the
audits, rollups, approximate summaries, publishing steps and streaming
variants a data team needs around it. Every job is a lazy Spark plan:
sources read with declared schemas, operators are DataFrame -> DataFrame
functions, and sinks write with Spark's own writers.
"""

__version__ = "0.1.0"
