"""Batch jobs that compose operators and publish named tables to a ``Store``.

Every job is safe to rerun after an interruption. Tables are replaced atomically, so readers never see a partial write.
"""
