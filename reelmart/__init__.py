"""Spark jobs that build, maintain and query a Parquet star schema from a film-rental database."""
