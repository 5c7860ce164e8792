"""Readers and writers of the file formats the pipeline exchanges."""
