"""Exact token counts for token budgets and length filters."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.encoding import broadcast_encoder
from panelcast.llm.texts import as_bytes


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, in a single scan without a shuffle.

    An Arrow UDF tokenizes batches of equal byte size, splitting long texts at safe boundaries, and returns
    only the counts to Spark. Null and empty texts count as 0. Duplicate rows are counted separately,
    empty input produces empty output, and existing columns with either name are overwritten.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(get_encoder().lengths(as_bytes(texts)))

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_tokens(text_col)})
