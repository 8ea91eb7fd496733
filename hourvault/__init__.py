"""hourvault: an hourly event warehouse built on Spark DataFrames.

Raw hourly event files are loaded incrementally, flattened into a typed
staging table, modelled as a star schema (calendar, actor and type-2
repository dimensions around an event fact), checked for quality and
published as analytical serving tables.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
