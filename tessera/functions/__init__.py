"""Column-level functions (Column -> Column) built from Spark SQL expressions."""
