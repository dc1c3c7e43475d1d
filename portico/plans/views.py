"""The two reporting views for SQL users, and a question answered from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portico.operators.reports import critical_hours, daily_consolidated

DAILY_VIEW, CRITICAL_VIEW = "v_resumen_diario_consolidado", "v_horarios_criticos"

GRADED_HOURS_PER_DAY = f"""
SELECT event_date, vehicle_type, total_accesses, over_capacity_events,
       coalesce(high_hours, 0) AS high_hours, coalesce(medium_hours, 0) AS medium_hours, coalesce(low_hours, 0) AS low_hours
FROM (SELECT event_date, vehicle_type, sum(total_accesses) AS total_accesses, sum(over_capacity_events) AS over_capacity_events
      FROM {DAILY_VIEW} GROUP BY event_date, vehicle_type)
LEFT JOIN (SELECT event_date, vehicle_type, count_if(occupancy_level = 'Alto') AS high_hours,
                  count_if(occupancy_level = 'Medio') AS medium_hours, count_if(occupancy_level = 'Bajo') AS low_hours
           FROM {CRITICAL_VIEW} GROUP BY event_date, vehicle_type)
USING (event_date, vehicle_type)
"""


def publish_views(hourly: DataFrame, daily: DataFrame) -> None:
    """Register the consolidated days and the graded over-capacity hours for the session's SQL users."""
    daily_consolidated(daily).createOrReplaceTempView(DAILY_VIEW)
    critical_hours(hourly).createOrReplaceTempView(CRITICAL_VIEW)
