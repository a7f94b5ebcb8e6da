"""DataFrame-to-DataFrame transformations.

Most take ``snapshots``: one row per company and month, joined with the company and sector columns,
as returned by ``operators.snapshots.build_banded_snapshots`` and ``Database.snapshots``.
Spark prunes any columns and months that an operator does not use.
"""
