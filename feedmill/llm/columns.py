"""Helpers for applying UDFs to text columns and adding the results to a DataFrame."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, concat, lit, md5, unhex

from feedmill.llm.words import CHUNK_BYTES, iter_chunk_slices


def encode_utf8(column: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(column, lit("")).cast("binary")


def apply_text_udf(
    batch_func: Callable[[list[bytes]], pa.Array],
    column: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``batch_func`` to a column in bounded chunks. It must return one value per text."""

    @arrow_udf(return_type)
    def process_chunks(texts: pa.Array) -> pa.Array:
        chunk_slices = iter_chunk_slices(texts, chunk_bytes)
        return pa.concat_arrays(
            [batch_func(texts[chunk].to_pylist()) for chunk in chunk_slices]
        )

    return process_chunks(encode_utf8(column))


def build_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], names=list(fields)
    )


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a 16-byte key, since IDs may be null or duplicated."""
    return unhex(
        md5(
            concat(
                encode_utf8(col("doc_id").cast("string")),
                lit(b":"),
                encode_utf8("text"),
            )
        )
    )


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` is in ``keys``, a materialized single-column table."""
    key_col = get_unique_column_name(docs, "doc")
    return docs.join(keys.toDF(key_col), row_key() == col(key_col), "left_anti")


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def get_unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add fields of a struct as columns, computing the struct once."""
    temp_col = get_unique_column_name(df, "fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)
