"""A PySpark data warehouse and customer analytics for e-commerce event logs."""
