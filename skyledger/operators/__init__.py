"""DataFrame transformations for aircraft tracking.

They do no table I/O, so batch jobs, streams and notebooks can share them.
"""
