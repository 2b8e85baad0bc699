"""Price and stock monitoring for online shops, built on PySpark.

Captured product pages are parsed into validated records, one per colour and size (a SKU). Records
are appended to a four-table store, and changes between snapshots generate alerts and digests.
"""

__version__ = "0.1.0"
