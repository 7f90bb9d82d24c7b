"""DataFrame-to-DataFrame transformations. They take no storage paths and write only scratch data."""
