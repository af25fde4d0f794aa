"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "posts": (
        "post_id bigint, dataset string, text string, app_lang string, "
        "posted_at timestamp, received_at timestamp"
    ),
    "csv_files": (
        "file_id bigint, dataset string, file_name string, uploaded_at timestamp, content string"
    ),
    "post_labels": (
        "label_id bigint, post_id bigint, rater_id bigint, label string, labelled_at timestamp"
    ),
    "language_samples": "sample_id bigint, lang string, text string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "datasets": "dataset string, header string, channel string",
    "sentiment_lexicon": (
        "word string, polarity double, subjectivity double, intensity double, is_modifier boolean"
    ),
    "lexicon_edits": (
        "edit_id bigint, word string, edit_kind string, polarity double, subjectivity double, "
        "intensity double, is_modifier boolean, edited_at timestamp"
    ),
    "noun_lemmas": "lemma string",
    "lemma_exceptions": "form string, lemma string",
    "glossary": "entry_id bigint, lang string, term string, english string",
    "custom_stop_words": "dataset string, word string",
}


@dataclass(frozen=True)
class Tables:
    """Reads input tables from a directory where each is stored as ``NAME.parquet``, a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
