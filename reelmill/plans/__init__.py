"""Movie data pipelines.

Each module defines DataFrame transformations, followed by queries with the signature
`name(spark, data_dir)` that run them on a directory of archived tables.
"""
