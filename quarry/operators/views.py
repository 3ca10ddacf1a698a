"""Named views and SQL.

Session views live as long as the session; global views are shared by every
session of the application under the ``global_temp`` database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def temp_view(df: DataFrame, name: str, replace: bool = True) -> str:
    """Register ``df`` as a session view; without ``replace`` an existing name raises."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return name


def global_view(df: DataFrame, name: str, replace: bool = True) -> str:
    """Register ``df`` for every session of the application; returns the qualified name."""
    if replace:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createGlobalTempView(name)
    return f"global_temp.{name}"


def sql_query(spark: SparkSession, text: str, **args) -> DataFrame:
    """Run SQL, binding ``:name`` parameters from keyword arguments."""
    return spark.sql(text, args=args or None)
