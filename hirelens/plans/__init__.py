"""Batch jobs: each reads its input paths, runs operators, writes its output and reports the result."""
