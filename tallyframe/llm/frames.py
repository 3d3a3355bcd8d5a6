"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyframe.llm.arrays import iter_row_blocks, lengths_to_offsets, to_struct_array
from tallyframe.llm.texts import Texts
from tallyframe.sources.folders import ScratchFolder
from tallyframe.sources.workspace import create_scratch_folder

BLOCK_BYTES = 1 << 19
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, np.ndarray | pa.Array]


def iter_text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a text column into row slices of about `block_bytes` to limit task memory usage."""
    return iter_row_blocks(
        lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy() + 1),
        block_bytes,
    )


def annotate(
    rows: DataFrame,
    input_cols: Sequence[str | Column],
    schema: str,
    compute: Callable[..., Columns],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or overwrite the columns in `schema` using an Arrow UDF, without a shuffle.

    `compute` receives a block of the first input column as `Texts`, followed by the same rows of
    the remaining input columns.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def annotate_batch(*columns: pa.Array) -> pa.Array:
        text, *other_cols = columns
        chunks = [pa.array([], arrow_type)]
        for block in iter_text_blocks(text, block_bytes):
            outputs = compute(
                Texts.of(text[block]), *(column[block] for column in other_cols)
            )
            chunks.append(
                to_struct_array(
                    **{field.name: outputs[field.name] for field in arrow_type}
                ).cast(arrow_type)
            )
        return pa.concat_arrays(chunks)

    result = annotate_batch(*input_cols)
    return rows.withColumns({name: result[name] for name in output_schema.names})


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by key so that joining the result back can use skew join optimization.

    Grouping directly on the key would let the join reuse that partitioning, and Spark splits
    skewed partitions only if the join itself shuffles both sides.
    """
    aggregated_df = rows.groupBy(F.struct(key).alias("_key")).agg(*aggregates)
    return aggregated_df.select("_key.*", *aggregated_df.columns[1:])


def bounded_sample(rows: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Sample the rows of up to `max_keys` keys by lowest hash, independent of partitioning."""
    key_hash = F.xxhash64(key)
    lowest_hashes_df = rows.select(key_hash.alias("lot")).orderBy("lot").limit(max_keys)
    return rows.where(key_hash <= F.lit(lowest_hashes_df.agg(F.max("lot")).first()[0]))


def stage(
    rows: DataFrame, scratch: ScratchFolder | None = None, **options: str
) -> DataFrame:
    """Materialize the rows as Parquet on shared storage, delete shuffle files, and read them back.

    The data is retained for the lifetime of `scratch`, or of the application if none is given.
    """
    spark = rows.sparkSession
    path = f"{(scratch or create_scratch_folder(spark)).path}/{uuid4().hex}"
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, original_setting)
    return spark.read.schema(rows.schema).parquet(path)
