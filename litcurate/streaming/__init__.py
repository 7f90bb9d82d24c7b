"""Structured Streaming jobs that incrementally update the batch jobs' results as data arrives."""
