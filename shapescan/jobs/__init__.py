"""Batch jobs that read biopsy records, profile them and store the results."""
