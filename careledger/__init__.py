"""Cohort reporting, record repair and analytics for pooled HIV clinic records, on Spark.

Every job is a function of ``(spark, source, ...)`` that returns a DataFrame. ``source`` is a folder of Parquet
tables or an open :class:`Database`.
"""

from careledger.scope import Scope
from careledger.session import build_session
from careledger.sources.database import Database, open_database
from careledger.vocabulary import Vocabulary

__all__ = ["Database", "Scope", "Vocabulary", "build_session", "open_database"]
