"""Language identification using unigram models over a fixed, public vocabulary of subword pieces.

Each language has its own piece probabilities. The likelihood of a text is marginalized over all
segmentations using the forward algorithm (Kudo, 2018). Pieces never cross word boundaries, so the
likelihood factorizes over words and each distinct word is scored only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from textmood.llm.batches import (
    CHUNK_BYTES,
    MemoizedFunction,
    bounded_slices,
    chunked_udf,
    value_lengths,
    broadcast_by_value,
    struct_array,
    text_chunks,
)
from textmood.llm.lattice import Lattice, PieceTrie
from textmood.llm.rows import wrap_rows, text_or_empty, unwrap_rows
from textmood.llm.shuffles import store
from textmood.llm.words import Words

UNDETERMINED = "und"

_SMOOTHING = 0.01
_LATTICE_CELLS = 2**19


@dataclass
class LanguageModel:
    """Per-language unigram models: a (piece, language) matrix of log-probabilities and each language's log prior."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def word_log_likelihoods(self, words: pa.Array) -> pa.Array:
        """Return a list of per-language log-likelihoods for each word."""
        num_languages = len(self.languages)
        chunks = bounded_slices(
            value_lengths(words) + 2, _LATTICE_CELLS // max(num_languages, 2)
        )
        chunk_scores = [
            self._lattice(words[chunk]).log_likelihoods(self.log_probabilities).ravel()
            for chunk in chunks
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate([[], *chunk_scores]).astype(np.float32), num_languages
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely ``lang``, with its posterior probability as ``score``."""
        words = Words.terms_of(texts)
        word_scores, word_idx = self._memo(words.strings())
        by_language = (
            word_scores.flatten().to_numpy().reshape(-1, len(self.languages)).T
        )
        text_idx = np.repeat(np.arange(len(texts)), words.counts)
        log_joint = (
            np.column_stack(
                [
                    np.bincount(text_idx, scores[word_idx], len(texts))
                    for scores in by_language
                ]
            )
            + self.log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return struct_array(
            lang=pc.if_else(
                has_letter,
                pa.array(self.languages).take(log_joint.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, posterior, 0.0),
        )

    def expected_counts(
        self, word_counts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield expected piece counts (the E-step) by ``cell``, a flat index into the log-probability matrix."""
        counts = np.zeros(self.log_probabilities.size)
        for chunk in text_chunks(word_counts, _LATTICE_CELLS // 2):
            lattice = self._lattice(chunk["text"])
            lang_idx = pc.index_in(
                chunk["lang"], value_set=pa.array(self.languages)
            ).to_numpy()
            edge_counts = (
                lattice.edge_shares(self.log_probabilities, lang_idx)
                * chunk["n"].to_numpy()[lattice.word]
            )
            np.add.at(
                counts,
                lattice.piece * len(self.languages) + lang_idx[lattice.word],
                edge_counts,
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    def _lattice(self, words: pa.Array) -> Lattice:
        """Build a lattice, prefixing each word with the space that byte-level vocabularies use to mark word starts."""
        return Lattice(pc.binary_replace_slice(words, 0, 0, " "), self.trie)

    @cached_property
    def _memo(self) -> MemoizedFunction:
        return MemoizedFunction(self.word_log_likelihoods)


def fit_languages(
    docs: DataFrame, trie: PieceTrie, passes: int = 3, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang``, using expectation-maximization from a uniform initialization.

    The texts are scanned once to count words per language, and each EM pass runs over those counts. The
    model has one parameter per piece and language. To bound the data that is collected and broadcast,
    a ``ValueError`` is raised if there are more than ``max_languages`` languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    uniform_log_probs = np.full(
        (len(trie.pieces), len(doc_counts)), -np.log(len(trie.pieces)), np.float32
    )
    model = LanguageModel(
        trie, list(doc_counts), np.log(list(doc_counts.values())), uniform_log_probs
    )
    if doc_counts:
        partial_counts = labelled.mapInArrow(
            _count_words, "lang string, text string, n long"
        )
        word_counts = store(
            partial_counts.groupBy("lang", "text").agg(F.sum("n").alias("n"))
        )
        for _ in range(passes):
            model = _run_em_step(model, word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and ``score``, its posterior probability.

    Ties go to the language that sorts first. Texts that are null or contain no letters get ``und`` and
    a score of 0, as do all texts if the model has no languages.
    """
    if not model.languages:
        return unwrap_rows(wrap_rows(docs), lang_pred=lit(UNDETERMINED), score=lit(0.0))
    model_bc = broadcast_by_value(docs.sparkSession, model)
    identify_udf = chunked_udf(
        lambda texts: model_bc.value.identify(texts), "lang string, score double"
    )
    predictions = wrap_rows(docs).select(
        "row", identify_udf(text_or_empty("row.text")).alias("guess")
    )
    return unwrap_rows(
        predictions, lang_pred=col("guess.lang"), score=col("guess.score")
    )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration, re-estimating each language's piece probabilities from smoothed expected counts."""
    model_bc = broadcast_by_value(word_counts.sparkSession, model)
    expected = word_counts.mapInArrow(
        lambda batches: model_bc.value.expected_counts(batches), "cell long, n double"
    )
    cell_totals = expected.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(model.log_probabilities.shape, _SMOOTHING)
    counts.flat[cell_totals["cell"].to_numpy()] += cell_totals["n"].to_numpy()
    return replace(
        model, log_probabilities=np.log(counts / counts.sum(axis=0)).astype(np.float32)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts by language within each batch, before the shuffle."""
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in text_chunks(
                [batch.filter(pc.equal(batch["lang"], language))], 2 * CHUNK_BYTES
            ):
                words, counts = (
                    Words.terms_of(chunk["text"]).strings().value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words)),
                        "text": words,
                        "n": counts,
                    }
                )
