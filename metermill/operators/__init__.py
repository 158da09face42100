"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that need an exact global ordering, or several passes over an aggregate,
eagerly materialize that aggregate to the shared checkpoint directory.
"""
