"""Column expressions and transformations shared by all document operators."""

from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from taktline.functions.columns import named

_INPUT_COLUMN_PREFIX = "row:"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def text_sha256() -> Column:
    """Return the lower-case hex SHA-256 of the text, which identifies a row's text in results."""
    return sha2(text_or_empty(), 256)


def held_out(folds: int) -> Column:
    """Return whether a document is in the holdout set (one in ``folds`` documents); null if its id is null."""
    return crc32(col("doc_id").cast("string")) % folds == 0


def quoted(name: str) -> Column:
    """Reference a column by name, quoting it so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def wrap_input_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Add the working columns, prefixing and escaping all input column names to avoid collisions."""
    aliases = {
        name: _INPUT_COLUMN_PREFIX + quote(name, safe="").replace(".", "%2E")
        for name in docs.columns
    }
    return docs.select(
        *(quoted(name).alias(wrapped_name) for name, wrapped_name in aliases.items()),
        *named(working_columns)
    )


def wrapped_column_names(df: DataFrame) -> list[str]:
    """Return the names that :func:`wrap_input_columns` gave the input columns."""
    return [name for name in df.columns if name.startswith(_INPUT_COLUMN_PREFIX)]


def unwrap_input_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Undo :func:`wrap_input_columns` and append ``output_columns``, which replace input columns of the same name."""
    original_names = {
        wrapped_name: unquote(wrapped_name.removeprefix(_INPUT_COLUMN_PREFIX))
        for wrapped_name in wrapped_column_names(df)
    }
    input_columns = (
        col(wrapped_name).alias(name)
        for wrapped_name, name in original_names.items()
        if name.lower() not in output_columns
    )
    return df.select(*input_columns, *output_columns)


def select_listed_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each (``doc_id``, ``text_sha256``) pair in ``keys_df``; the join is null-safe.

    The join key includes both id and text hash, so a large group of duplicate texts is spread across all tasks. Rows
    with the same id and text are deduplicated before the shuffle.
    """
    non_text_columns = [
        quoted(name).cast("string") for name in docs.columns if name != "text"
    ]
    keyed_df = wrap_input_columns(
        docs,
        key=struct("doc_id", text_sha256().alias("text_sha256")),
        order=xxhash64(*non_text_columns),
    )
    deduplicated_df = keyed_df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("order"))
    ).filter("n = 1")
    return unwrap_input_columns(
        deduplicated_df.join(
            keys_df.select(struct("doc_id", "text_sha256").alias("key")), "key", "semi"
        )
    )
