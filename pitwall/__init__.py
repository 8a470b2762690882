"""pitwall: a PySpark batch and streaming engine for a motor-racing results lakehouse.

Raw landing files (CSV, JSON Lines, multi-line JSON arrays) are ingested under fixed
schemas into bronze tables, cleaned into silver tables, and joined into a gold star
schema (three dimensions and one fact table). Reports, standings, data-quality checks,
sketches, graph scores and models run on top of the same cleaned results.

Everything is expressed with the DataFrame API so that Catalyst prunes columns, pushes
filters into the Parquet scan and plans partial aggregations before each shuffle.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
