"""Batch jobs: each reads `Tables`, publishes versioned tables to a `target` directory and returns its main result.

Rerunning a job publishes a new version of each table, which supersedes the previous one for readers.
"""
