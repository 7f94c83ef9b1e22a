"""Readers and writers: workbooks, CSV, the staging area and the target database."""
