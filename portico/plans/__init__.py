"""Composed plans: lazy layers, the daily ETL run, incremental refreshes."""
