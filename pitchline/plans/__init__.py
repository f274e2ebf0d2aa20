"""Composed jobs, each a function of (spark, base_dir) returning a DataFrame, with the DuckDB SQL
that states the same result beside each job."""
