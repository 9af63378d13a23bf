"""DataFrame building blocks.

Each operator is a pure function of DataFrames (and plain parameters) that
returns a lazy DataFrame, so it composes with ``DataFrame.transform`` and
lets Catalyst plan the whole job at once. None reads the clock; the
processing time is always a parameter.
"""
