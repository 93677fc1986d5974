"""skyweave: build and analyse an infrared source catalog with Spark.

The package loads delimited source catalogs and exclusion lists, flattens
JSON dumps of image subjects and volunteer votes, cross-matches sources by
sky position against staged external catalogs, and combines everything into
a per-source report.  Every operator is a DataFrame -> DataFrame function
built from Spark's own functions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
