"""The batch jobs, grouped by subject.

A job is a function of a session and a ``source``, usually the folder of the input tables, that
returns a DataFrame. Jobs that keep tables also take ``output_dir``; without it they write to a
fresh scratch folder.
"""
