"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifiers, quote_identifier
from lakerefine.llm.arrays import flatten_bytes, release_memory, iter_row_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXTS_PER_BLOCK = 4096
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session unless one is already configured.

    Spark's default suits short rows. With documents, each task would hold several copies of a
    64 MiB batch off-heap, where no memory setting accounts for them.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, "2m")


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, block_bytes: int = 2**18
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited blocks of texts."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffered = []
        for batch in batches:
            texts = pa.concat_arrays([*buffered, batch])
            blocks = iter_row_slices(
                flatten_bytes(texts)[1], block_bytes, TEXTS_PER_BLOCK
            )
            blocks = [texts[block] for block in blocks]
            yield from map(func, blocks[:-1])
            buffered = blocks[-1:]
        yield from map(func, buffered)
        release_memory()

    return F.arrow_udf(apply_in_blocks, return_type)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*quote_identifiers(df.columns)).alias("row")


def unpack_row(
    df: DataFrame, result_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    result_cols = result_cols or {}
    original_names = {name.lower(): name for name in df.schema["row"].dataType.names}
    columns = {
        key: F.col(f"row.{quote_identifier(name)}")
        for key, name in original_names.items()
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    return df.select(*columns.values())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    packed_df = df.select(pack_row(df), struct.alias("result"))
    field_names = packed_df.schema["result"].dataType.names
    return unpack_row(packed_df, {name: F.col("result")[name] for name in field_names})


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on a hash of ``doc_id``.

    Rows are prefiltered on the hash so that only slightly more than ``max_rows`` need sorting.
    """
    sample_key = deterministic_uniform(F.col("doc_id"), "sample")
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction)
        .orderBy(sample_key, *quote_identifiers(df.columns))
        .limit(max_rows)
    )


def deterministic_uniform(key: Column, salt: str) -> Column:
    """Hash ``key`` and ``salt`` to a pseudorandom value in [0, 1), stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), key), 11) / float(2**53)
