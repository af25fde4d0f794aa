"""Input tables and tokenizer files for the jobs and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textmood.llm.batches import CHUNK_BYTES
from textmood.operators.frames import repartition_for_parallelism

BPE_FILE = "byte_bpe_50k.json"
MULTILINGUAL_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table and conform it to its expected schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").to(
        StructType.fromDDL(_SCHEMAS[table_name])
    )


def prepare_for_python_workers(docs: DataFrame) -> DataFrame:
    """Repartition documents across all cores and limit the session's Arrow batches to a few megabytes.

    The JVM and the Python worker both buffer each batch more than once, so Spark's 64 MB default uses
    hundreds of megabytes per core. An explicitly configured batch size is left unchanged.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    return repartition_for_parallelism(docs)


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
