"""Capture a DataFrame's query plan as a string."""

from contextlib import redirect_stdout
from io import StringIO


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
