"""DataFrame transformations, each ``DataFrame -> DataFrame``."""
