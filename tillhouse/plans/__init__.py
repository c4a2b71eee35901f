"""Jobs that persist results: loads, the warehouse build, incremental updates, exports and reports.

Jobs report progress through ``logging`` and write any unbounded output to a table.
"""
