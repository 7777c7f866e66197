"""Batch jobs that read and write files: the three training stages and table maintenance."""
