"""Column and join helpers that avoid conflicts with the other columns of a caller's DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.operators.joins import fits_broadcast


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitized_text(name: str) -> Column:
    """Sanitize a text column for the operators: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow DataFrame that will be joined to rows containing document text.

    Uses a broadcast join if it is small enough, to avoid shuffling the text. Otherwise uses a shuffle hash join,
    which shuffles both sides but avoids sorting the text. The size check evaluates the DataFrame one extra time.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def filter_by_ids(
    docs: DataFrame, id_column: str, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose id is in the single-column DataFrame `ids`, or exclude them with `left_anti`."""
    join_key = unique_column_name(docs, "id")
    return docs.join(
        with_join_hint(ids.toDF(join_key)),
        quoted_col(id_column) == F.col(join_key),
        how,
    )
