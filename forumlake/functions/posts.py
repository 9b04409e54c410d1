"""Post and post-history type codes, and the thread key expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value of posts.posttypeid.
QUESTION_POST_TYPE = 1

# Values of posthistory.posthistorytypeid.
CREATION_TYPES = (1, 2, 3)
EDIT_TYPES = (4, 5, 6)
CLOSE_TYPE = 10
REOPEN_TYPE = 11


def is_question() -> Column:
    return F.col("posttypeid") == QUESTION_POST_TYPE


def has_history_type(*type_ids: int) -> Column:
    """Check whether a history row has one of ``type_ids``. A null type gives false, not null."""
    history_type = F.col("posthistorytypeid")
    return history_type.isNotNull() & history_type.isin(*type_ids)


def thread_key() -> Column:
    """Return the key shared by a question and its answers: ``parentid`` if set, else ``id``."""
    return F.when(F.col("parentid") != 0, F.col("parentid")).otherwise(F.col("id"))
