"""Analysis tables and fieldwork reports."""
