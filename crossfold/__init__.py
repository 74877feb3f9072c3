"""crossfold: turn human-formatted spreadsheet cross-tabs into analysis-ready monthly facts.

The package is a set of composable PySpark DataFrame operators:

* ``sources``   read and write the raw landings, sheet grids, block files, Parquet and SQL tables;
* ``functions`` Column-level helpers (labels, months, numbers, periods);
* ``operators`` block location, slicing and reshaping, fact analytics, data-quality reports;
* ``plans``     end-to-end jobs composed from the operators, plus one callable per named query;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

from crossfold.layout import DEFAULT_LAYOUT, FACT_SCHEMA, GRID_SCHEMA, Layout

__all__ = ["DEFAULT_LAYOUT", "FACT_SCHEMA", "GRID_SCHEMA", "Layout"]
