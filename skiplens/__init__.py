"""skiplens: vehicle repair claim analytics on Apache Spark.

Claims are modelled as three levels -- a claim (one vehicle visit to one
dealer), the campaign jobs inside it, and each job's labor lines -- and every
report, feature table and model in this package is a DataFrame computation
over those levels.  See README.md for the module map.
"""

from skiplens.operators.hierarchy import ClaimTables, build_claim_tables

__all__ = ["ClaimTables", "build_claim_tables"]
