"""DataFrame-to-DataFrame operators of the funnel.

Operators do no I/O: they take DataFrames (and plain parameters) and return a lazy DataFrame,
so Catalyst can prune columns, push filters to the Parquet scans and choose join strategies
over the whole composed plan.
"""
