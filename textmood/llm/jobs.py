"""Jobs that apply each operator to the ``documents`` table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from textmood.llm.bpe import round_trip
from textmood.llm.byte_codec import ByteCodec
from textmood.llm.decontamination import find_leaks, split_items
from textmood.llm.inputs import (
    BPE_FILE,
    MULTILINGUAL_PIECES_FILE,
    prepare_for_python_workers,
    read_table,
    tokenizer_file,
)
from textmood.llm.jaccard_join import near_duplicate_groups
from textmood.llm.language_id import fit_languages, identify_languages
from textmood.llm.lattice import PieceTrie
from textmood.llm.line_dedup import drop_common_lines
from textmood.llm.pseudonyms import pseudonymize
from textmood.llm.quality_classifier import RuleEnsemble
from textmood.llm.quality_rules import REPORTED_COUNTS, DecisionList
from textmood.llm.rows import assign_fold, text_or_empty
from textmood.llm.substring_dedup import drop_repeated_spans
from textmood.llm.token_files import read_token_files, write_token_files
from textmood.sources.scratch import resolve_output_dir

END_ID = 2

PSEUDONYM_KEY_SETTING = "spark.textmood.pseudonym.secret"
DEMO_KEY = "public key for trial runs"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_python_workers(read_table(spark, data_dir, "documents"))


def _sha256(value: Column, name: str) -> Column:
    return sha2(value, 256).alias(name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents. Return per-document line counts and a hash of the remaining text."""
    cleaned = drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty(), "kept_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop 13-word spans seen in an earlier document. Return per-document counts and a hash of the remaining words."""
    # Match any whitespace sequence except a single space. A single leading character class speeds up the search.
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "))
    cleaned = drop_repeated_spans(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its results under the base rules and rules learned from ``labels``."""
    docs = _read_documents(spark, data_dir)
    evaluated = DecisionList.fit(docs, read_table(spark, data_dir, "labels")).judge(
        docs
    )
    return evaluated.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rejected_by"
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", assign_fold(3).eqNullSafe(1)
    )
    trie = PieceTrie.from_rank_file(
        tokenizer_file(MULTILINGUAL_PIECES_FILE, tokenizer_dir)
    )
    predictions = identify_languages(
        docs, fit_languages(docs.filter("NOT held_out"), trie)
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms.

    The key is read from the session config ``spark.textmood.pseudonym.secret``. If it is unset, a publicly
    known demo key is used, and anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), key)
    return pseudonymized.select("doc_id", "text", "n_replaced", "replaced_kinds")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return tokenize_documents(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and hashes of the ids and the decoded text."""
    return round_trip(
        docs, ByteCodec.from_file(tokenizer_file(BPE_FILE, tokenizer_dir))
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(col("id_bytes"), "ids_sha256"),
        _sha256(col("decoded"), "decoded_sha256"),
        "token_ids",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the ``benchmark`` items it contains."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    return find_leaks(_read_documents(spark, data_dir), items).select(
        "doc_id", "contaminated", "leaks"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    output_dir = resolve_output_dir(spark, output)
    codec = ByteCodec.from_file(tokenizer_file(BPE_FILE, tokenizer_dir))
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, codec, END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A quarter are held out from training."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", assign_fold(4).eqNullSafe(2)
    )
    model = RuleEnsemble.fit(
        docs.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    return model.score(docs).select("doc_id", "held_out", "score", "predicted")
