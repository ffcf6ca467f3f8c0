"""Reports on sales, products, customers, shipping and stock, as functions of the clean tables.

Standard windows run only over rows pre-aggregated by day, month, store or similar, so the date
range or a small dimension bounds their partition size. Unbounded groups use ``SlicedWindow``.
"""
