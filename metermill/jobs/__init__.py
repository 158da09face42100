"""Batch jobs that run operators, validate and log the results, and write them to files.

Each job overwrites its previous output and returns the new output as read back from storage.
"""
