"""A PySpark lakehouse for sports activities and gear wear."""
