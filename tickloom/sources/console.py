"""Console output for query results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit


def print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print a header and all rows, or the first `limit`, without truncation. Fetches one partition at a time."""
    string_columns = (
        coalesce(df[name].cast("string"), lit("NULL")) for name in df.columns
    )
    lines_df = df.select(concat_ws(" | ", *string_columns))
    print(" | ".join(df.columns))
    for (line,) in (
        lines_df if limit is None else lines_df.limit(limit)
    ).toLocalIterator():
        print(line)
