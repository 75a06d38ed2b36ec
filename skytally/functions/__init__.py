"""Column expressions for time, geography, JSON and identifiers, and a few NumPy helpers."""

from pyspark.sql import Column

ColumnOrName = Column | str
