"""vistaflow: Spark-native image featurisation.

Scan image folders and ZIP batches, label each image by its folder, count classes,
decode and normalise pictures, embed them with a user-supplied network, reduce the
vectors with distributed PCA and write Parquet or CSV.  Everything is a function from
DataFrame to DataFrame, so Catalyst plans the scans, joins and aggregations.
"""

__version__ = "0.1.0"
