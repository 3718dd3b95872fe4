"""Batch jobs that read input tables and publish results to an output directory."""
