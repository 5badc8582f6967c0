"""Streaming jobs that update tables incrementally as files arrive and resume from checkpoints.

Each run processes all files added since the last run with the same ``target_dir`` and then exits,
so it works with any scheduler. Checkpoints are stored in ``target_dir`` with the output tables.
"""
