"""Jobs and queries that compose the operators over the campaign and score tables.

Every query is a function ``(spark, folder) -> DataFrame`` that reads the named tables
from `folder`.
"""
