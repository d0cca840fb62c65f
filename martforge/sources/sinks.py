"""Publishing relations: named views and stored tables with descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martforge.sources.tables import StoredTable, month_period


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a relation for SQL without storing its rows; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def describe_columns(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """Attach column descriptions; Parquet keeps them in the file footer."""
    for column, text in descriptions.items():
        if column in df.columns:
            df = df.withMetadata(column, {"comment": text})
    return df


def write_table(
    df: DataFrame,
    root: str,
    label: str,
    comment: str | None = None,
    column_comments: dict[str, str] | None = None,
    date_column: str | None = None,
) -> StoredTable:
    """Rebuild a stored table in full and publish it in one commit.

    With ``date_column`` the files are laid out by its month and sorted by
    it, so a date filter reads only the months it needs.  The old content
    stays readable until the commit, so a failed rebuild keeps it.
    """
    table = StoredTable(
        df.sparkSession,
        root,
        period_of=month_period(date_column) if date_column else None,
        sort_by=(date_column,) if date_column else (),
    )
    table.replace_all(describe_columns(df, column_comments or {}), label, comment)
    return table
