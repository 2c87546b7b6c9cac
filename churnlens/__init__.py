"""churnlens: subscriber retention analytics on Spark.

Raw customer snapshot records go in; one cleaned, typed and scored row per
customer comes out, along with a per-segment BI extract, a ranked list of
high-risk customers, and audit tables describing what cleaning changed.
Every step is a DataFrame transformation made of Spark built-ins.
"""

__version__ = "0.1.0"
