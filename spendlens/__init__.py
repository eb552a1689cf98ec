"""spendlens: spend analytics and incremental loading of public expense claims on Spark.

The package has two halves that share one data model:

* loading: landed API pages (``raw_pages``) are decoded, normalised and merged into a
  member dimension and an insert-only expense fact table (:mod:`spendlens.operators.ingest`,
  :mod:`spendlens.plans.load`, :mod:`spendlens.streaming`);
* analytics: the expense table is joined to the members into a ledger and answered with
  composable ``DataFrame -> DataFrame`` operators (:mod:`spendlens.operators`).

Every operator is a lazy DataFrame transformation; nothing is collected to the driver.
"""

__version__ = "0.1.0"
