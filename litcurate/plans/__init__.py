"""Pipeline jobs. Each takes input locations and an output directory, and is safe to rerun.

See `sources.inputs` for the supported input locations.
"""
