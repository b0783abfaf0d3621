"""Operators that prepare large text corpora for language-model training.

Nothing else in the library imports this subpackage.  Its operators take and
return DataFrames; ``jobs`` holds one ``(spark, data_dir)`` entry per job.
"""
