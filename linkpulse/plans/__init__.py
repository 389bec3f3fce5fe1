"""Batch jobs, one function per job, each taking (spark, base_dir)."""
