"""Batch jobs that translate exports into a staging area and load it into the database."""
