"""Runnable jobs: each reads the extracts under one folder and returns the
result DataFrame (writing tables first where the job publishes).

Every job has the signature ``job(spark, base_dir, **params)``.
"""
