"""Analytics implemented as DataFrame transformations.

Unless documented otherwise, ``events`` is deduplicated, as stored in the warehouse, and
``products`` is the dimension table with one row per product id.
"""
