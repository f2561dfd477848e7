"""DataFrame transformations. They don't read inputs or write outputs themselves.

Most are lazy and only build a query plan. Those that iterate, compute table statistics or reuse an intermediate
result run Spark jobs eagerly, and materialize what they need in the shared scratch directory.
"""
