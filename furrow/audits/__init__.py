"""Data-quality checks on the exports, the rules, the staging area and the database."""
