"""Which directory statuses count as active."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE = "active"


def counts_as_active(status: Column | str) -> Column:
    """True when the status, lower-cased but not trimmed, equals ``active``.

    ``Active`` and ``ACTIVE`` pass; ``active `` (trailing blank), ``inactive``
    and null do not. Null gives false rather than null so the column can be
    reported as a flag.
    """
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.lower(col) == F.lit(ACTIVE), F.lit(False))
