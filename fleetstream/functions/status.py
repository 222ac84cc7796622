"""Engine status derived from engine temperature.

'DANGER' above 240 degrees, 'WARNING' above 220, otherwise 'OK'; a missing
temperature has no status. Written as a ``CASE`` expression so it stays in
generated code, and registered as a SQL function for SQL users.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DANGER_ABOVE = 240
WARNING_ABOVE = 220

#: Name under which the function is callable from SQL.
SQL_FUNCTION_NAME = "EngineStatus"


def engine_status(temperature: str | Column = "engine_temperature") -> Column:
    """Status label of one reading; null for a null temperature."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return (F.when(t > DANGER_ABOVE, F.lit("DANGER"))
            .when(t > WARNING_ABOVE, F.lit("WARNING"))
            .when(t.isNotNull(), F.lit("OK")))


def register_engine_status(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register the status rule as a temporary SQL function and return its name.

    A SQL function body is inlined by the optimizer, so calls from SQL keep
    whole-stage code generation, unlike a Python UDF.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(engine_temperature INT) "
        f"RETURNS STRING RETURN CASE "
        f"WHEN engine_temperature > {DANGER_ABOVE} THEN 'DANGER' "
        f"WHEN engine_temperature > {WARNING_ABOVE} THEN 'WARNING' "
        f"WHEN engine_temperature IS NOT NULL THEN 'OK' END")
    return name
