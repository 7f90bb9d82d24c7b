"""Readers for the input tables and their underlying raw CSV, XML and tar.gz files."""
