"""Document DataFrame helpers: Arrow batch transforms over the text column, and row keys."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellkpi.functions.literals import named

# Approximate bytes of text a task processes at a time. A single longer text is never split.
SLICE_BYTES = 3 << 20


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns plus the columns ``func`` computes from each row's text.

    ``func`` receives batches of texts, with nulls replaced by empty strings, and returns one array
    per field of ``schema``. A computed column replaces a ``keep`` column of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    keep_cols = [name for name in keep if name.lower() not in added_schema.names]
    output_schema = StructType(
        [*docs.select([named(name) for name in keep_cols]).schema, *added_schema]
    )
    return map_text_batches(
        docs, lambda texts, *rest: [*rest, *func(texts)], output_schema, *keep_cols
    )


def map_text_batches(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: StructType | str,
    *extra_cols: str,
) -> DataFrame:
    """Apply ``func`` to each batch of texts and ``extra_cols``, and return the rows it produces."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chain.from_iterable(map(_split_batch, batches)):
            texts = chunk["text"].cast(pa.large_string()).fill_null("")
            columns = func(texts, *(chunk[name] for name in extra_cols))
            yield pa.record_batch(
                list(map(pa.array, columns, arrow_schema.types)), schema=arrow_schema
            )

    input_df = docs.select(
        [named(name).alias(name) for name in dict.fromkeys([*extra_cols, "text"])]
    )
    return input_df.mapInArrow(process_batches, schema)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)]))


def row_key(docs: DataFrame) -> Column:
    """Build a null-safe key that is equal for rows with the same id and text."""
    digest = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return F.struct(docs["doc_id"].alias("doc_id"), digest.alias("digest"))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing
    )
