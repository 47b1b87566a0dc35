"""DataFrame helpers shared by the corpus operators."""

import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial, wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import (
    materialize_and_clean_up,
    materialize,
    session_settings,
    apply_tuning_defaults,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate tables key documents by ID and text hash, since IDs may be null or duplicated.
DOC_KEY = ["doc", "version"]
NULL_ID = 2**63 - 1
VERSION_BITS = 31

# Maximum number of 64-bit words in a Bloom filter (one per row), about 10 MB as a broadcast table.
BLOOM_FILTER_WORDS = 1 << 18

# Size of the Arrow batches sent to Python workers. Each task holds several copies of a batch outside the JVM heap.
ARROW_BATCH_BYTES = 4 << 20


def configure_text_session(spark: SparkSession) -> None:
    """Apply the library's tuning defaults and ``ARROW_BATCH_BYTES`` without overriding user settings."""
    apply_tuning_defaults(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def uniform_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1) that is deterministic across reruns and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside an array lambda."""
    return F.transform(F.array(value), func)[0]


def checkpointed(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory, read them back, and clean up upstream shuffle files."""
    spark = rows.sparkSession
    configure_text_session(spark)
    # Skip shrinking the driver heap in local mode, where tasks share it and need the memory.
    with (
        nullcontext() if spark.sparkContext._jsc.isLocal() else heap_given_back(spark),
        session_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ),
    ):
        return materialize(rows)


@contextmanager
def heap_given_back(spark: SparkSession) -> Iterator[None]:
    """Trigger garbage collection on the driver JVM after the block if its heap grew.

    Spark only releases a completed step's broadcast tables after a GC, and the JVM tends to grow its heap instead.
    Over dozens of short steps, the driver would otherwise reach its maximum heap size despite needing little memory.
    """
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    initial_heap_bytes = runtime.totalMemory()
    yield
    if runtime.totalMemory() > initial_heap_bytes:
        runtime.gc()


def frees_its_scratch[**Given](
    step: Callable[Given, DataFrame],
) -> Callable[Given, DataFrame]:
    """Decorate ``step`` to checkpoint its result and clean up the intermediate tables it wrote."""

    @wraps(step)
    def wrapper(*args: Given.args, **kwargs: Given.kwargs) -> DataFrame:
        return materialize_and_clean_up(partial(step, *args, **kwargs), checkpointed)

    return wrapper


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().int}"


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column with the same name."""
    struct_col = temp_column_name()
    struct_df = rows.withColumn(struct_col, struct)
    return struct_df.withColumns(
        {
            name: F.col(struct_col)[name]
            for name in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def apply_arrow_udf(
    func: Callable[..., pa.Array], schema: str, *cols: Column | str
) -> Column:
    """Apply ``func`` as a vectorized Arrow UDF, evaluating each row once.

    The UDF is marked nondeterministic only to prevent the optimizer from duplicating it in downstream filters.
    """
    return F.arrow_udf(func, schema).asNondeterministic()(*cols)


def key_columns() -> list[Column]:
    """Return the expressions that compute a document's ``DOC_KEY``."""
    version = F.xxhash64(F.col("text").cast("string")).bitwiseAND(
        (1 << VERSION_BITS) - 1
    )
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)), version]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text``, replacing null text with an empty string."""
    return docs.select(
        *key_columns(), F.coalesce(F.col("text").cast("string"), F.lit(""))
    ).toDF(*DOC_KEY, "text")


def join_results(
    docs: DataFrame, results_df: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results_df`` to ``docs`` and add the fields of the struct ``build_output(result)`` as columns.

    ``results_df`` must have at most one row per ``DOC_KEY``; ``result`` is that row as a struct, or null if unmatched.
    """
    # Compute the join key up front so that text is only shuffled if it is used downstream.
    doc_col = temp_column_name()
    version_col = temp_column_name()
    result_col = temp_column_name()
    keyed_df = docs.withColumns(dict(zip((doc_col, version_col), key_columns())))
    join_cond = (F.col(doc_col) == F.col(result_col)["doc"]) & (
        F.col(version_col) == F.col(result_col)["version"]
    )
    joined_df = keyed_df.join(
        results_df.select(F.struct("*").alias(result_col)), join_cond, "left"
    )
    return expand_struct(joined_df, build_output(F.col(result_col))).drop(
        doc_col, version_col, result_col
    )


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep the rows whose join key ``on`` may occur in ``keys_df``, without shuffling ``rows``.

    The Bloom filter has a fixed size, so false positives grow with the number of keys. Follow it with an exact join.
    """
    word_index = F.expr(f"xxhash64({on}) & {BLOOM_FILTER_WORDS - 1}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({on}), {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def join_texts(keys_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` to ``keys_df`` on ``DOC_KEY``. A Bloom filter drops most unmatched texts before the shuffle."""
    return keys_df.join(
        bloom_prefilter(texts, keys_df, "doc")
        .select(*DOC_KEY, "text")
        .dropDuplicates(DOC_KEY),
        DOC_KEY,
    )
