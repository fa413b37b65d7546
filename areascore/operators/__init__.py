"""DataFrame transformations for every step from observations to indices, and for the related analyses.

Operators are independent of data sources and sinks. Those that read an intermediate result twice run the
first pass eagerly when called.
"""
