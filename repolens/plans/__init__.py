"""Runnable jobs: read the stored tables or files from a folder and run a report."""
