"""vaultspark: a Spark-native Data Vault and star-schema warehouse.

Raw retail extract feeds are landed into bronze tables with lineage, modelled
into hash-keyed hubs, links and satellites (with history), published as
star-schema dimensions and facts, and audited by data-quality checks that
return DataFrames.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark's own functions, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
