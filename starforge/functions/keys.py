"""Content-derived keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(session: str | Column, start_time: str | Column) -> Column:
    """Lower-case hex MD5 of the session number followed by 'yyyy-MM-dd HH:mm:ss'.

    There is no separator; NULL when either part is NULL.
    """
    s = F.col(session) if isinstance(session, str) else session
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(s.cast("string"), F.date_format(t, "yyyy-MM-dd HH:mm:ss")))
