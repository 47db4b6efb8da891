"""starforge: dimensional ETL on Spark DataFrames.

Raw activity logs, song catalogs, arrival records and city demographics become
checked star schemas and query-keyed lookup tables.  Every step is a function
from DataFrame to DataFrame (or a load that writes one), so Catalyst plans the
whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
