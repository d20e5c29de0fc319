"""Structured Streaming jobs over arriving match files.

Match files land in a folder (Parquet in the ``match_files`` layout); the
jobs read that folder as a stream with an explicit schema, in file
modification order, a bounded number of files per micro-batch.  Progress is
kept in a checkpoint folder, so a stopped or failed query resumes where it
left off; every sink is idempotent per micro-batch, so a re-run batch
neither loses nor repeats rows.
"""
