"""Named jobs over the property-market tables, each a function (spark, base) -> DataFrame.

``base`` is the folder holding the tables as ``<name>.parquet``.
"""
