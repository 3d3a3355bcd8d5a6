"""Batch jobs that write tables: database loads, reporting runs and incremental merges.

All jobs publish through `tallyframe.sources.store`, so they can be safely interrupted and rerun.
Where `output_dir` is optional, omitting it does a trial run that writes to a scratch folder.
"""
