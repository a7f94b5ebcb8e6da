"""Track employers against national hiring quotas with Apache Spark.

* ``functions``: column expressions for shares, bands, months and text.
* ``sources``: input schemas, the published table store and scratch storage.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``models``: statistical models fitted on the snapshots.
* ``plans``: batch jobs that take a SparkSession and a data directory.
* ``streaming``: jobs that update results incrementally as filings arrive.
"""

__version__ = "0.1.0"
