"""Pipeline stages shared by most jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from textmood.operators.frames import repartition_for_parallelism
from textmood.operators.language import LanguageDetector
from textmood.operators.lemmas import Lemmatizer
from textmood.operators.naive_bayes import NaiveBayes
from textmood.operators.records import (
    dedup_records,
    filter_valid_posts,
    with_clean_text,
    with_tokens,
)
from textmood.operators.scoring import Lexicon
from textmood.operators.training import examples, fit_eligible_groups, get_test_split
from textmood.operators.translation import Glossary
from textmood.sources.tables import Tables


class Corpus:
    """The posts and dictionaries in an input directory, each initialized lazily."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.tables = Tables(spark, data_dir)

    @cached_property
    def lexicon(self) -> Lexicon:
        """The sentiment lexicon."""
        return Lexicon(self.tables["sentiment_lexicon"])

    @cached_property
    def lemmatizer(self) -> Lemmatizer:
        """The dictionary-based noun lemmatizer."""
        return Lemmatizer(self.tables["noun_lemmas"], self.tables["lemma_exceptions"])

    @cached_property
    def glossary(self) -> Glossary:
        """The glossary for word-for-word translation."""
        return Glossary(self.tables["glossary"])

    @cached_property
    def detector(self) -> LanguageDetector:
        """The language detector fitted on the labelled samples."""
        return LanguageDetector.fit(
            repartition_for_parallelism(self.tables["language_samples"])
        )

    @cached_property
    def posts(self) -> DataFrame:
        """Posts with null texts and header rows removed. Duplicates are kept."""
        return filter_valid_posts(self.tables["posts"], self.tables["datasets"])

    @cached_property
    def records(self) -> DataFrame:
        """Valid posts, deduplicated by text within each dataset."""
        return dedup_records(self.tables["posts"], self.tables["datasets"])

    @cached_property
    def cleaned(self) -> DataFrame:
        """Records with a ``clean_text`` column intended for tokenization rather than display."""
        return with_clean_text(self.records, "words")

    @cached_property
    def readable(self) -> DataFrame:
        """Records with a ``clean_text`` column that also has normalized whitespace."""
        return with_clean_text(self.records)

    @cached_property
    def scored(self) -> DataFrame:
        """Cleaned records with sentiment scores and class, plus tokens for downstream reuse."""
        return self.lexicon.score(with_tokens(self.cleaned))

    @cached_property
    def examples(self) -> DataFrame:
        """Non-neutral records with labels and a train/test split."""
        return examples(self.scored)

    @cached_property
    def model(self) -> NaiveBayes:
        """The classifier fitted on the training set; untrained if the corpus is too small."""
        return fit_eligible_groups(self.examples)

    @cached_property
    def predictions(self) -> DataFrame:
        """The classifier's predictions on the test set."""
        return self.model.predict(
            get_test_split(self.examples), ["post_id", "target"]
        ).drop("known_terms")
