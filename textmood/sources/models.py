"""Classifier persistence. Vocabulary, priors, likelihoods and smoothing are committed together as one table.

``output/model`` holds a fixed number of slots. Each save overwrites the oldest slot and then writes a marker
with the next version number, so a failed save leaves the latest model intact and storage stays bounded.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, lit

from textmood.operators.naive_bayes import NaiveBayes
from textmood.session import session_settings
from textmood.sources.files import folder_writer, list_names, write_marker, write_table

FITTED, LOADED = "fitted", "loaded"
MAX_RETAINED_MODELS = 2

_VERSION_MARKER = "_VERSION-"


def save_model(model: NaiveBayes, output: str, keep: int = MAX_RETAINED_MODELS) -> None:
    """Save a new model version, retaining at most ``keep`` versions. Grouped models are partitioned by group."""
    if keep < 2:
        raise ValueError("a safe save needs room for two models")
    spark = model.table.sparkSession
    versions = _get_slot_versions(spark, output)
    slot = min(
        (f"{output}/model/{index}" for index in range(keep)),
        key=lambda path: versions.get(path, 0),
    )
    if model.by:
        with folder_writer(model.table, model.by) as writer:
            writer.parquet(slot, mode="overwrite")
    else:
        write_table(model.table, slot)
    write_marker(
        spark, f"{slot}/{_VERSION_MARKER}{max(versions.values(), default=0) + 1}"
    )


def find_latest_model_folder(spark: SparkSession, output: str) -> str | None:
    """Return the path of the latest committed model, or ``None`` if there is none."""
    versions = _get_slot_versions(spark, output)
    return max(versions, key=versions.get, default=None)


def load_model(
    spark: SparkSession, output: str, by: tuple[str, ...] = ()
) -> NaiveBayes | None:
    """Load the latest committed model, or return ``None`` if it is missing or untrained.

    ``by`` lists the group columns the model was saved with; they are read back as strings.
    """
    folder = find_latest_model_folder(spark, output)
    if folder is None or (
        by
        and not any(name.startswith(f"{by[0]}=") for name in list_names(spark, folder))
    ):
        return None
    with session_settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        model_df = spark.read.parquet(folder)
    normalized_df = model_df.withColumns(
        {name: coalesce(col(name).cast("string"), lit("")) for name in by}
    )
    model = NaiveBayes(normalized_df, by)
    return model if model.is_trained else None


def load_or_fit(
    spark: SparkSession, output: str, fit_fn: Callable[[], NaiveBayes]
) -> tuple[NaiveBayes, str]:
    """Load the saved model, or fit one and save it if trained. Return it with ``"loaded"`` or ``"fitted"``."""
    if (saved_model := load_model(spark, output)) is not None:
        return saved_model, LOADED
    model = fit_fn()
    if not model.is_trained:
        return model, FITTED
    save_model(model, output)
    return load_model(spark, output), FITTED


def _get_slot_versions(spark: SparkSession, output: str) -> dict[str, int]:
    """Map the path of each committed slot to its version number."""
    slots = [
        f"{output}/model/{name}"
        for name in list_names(spark, f"{output}/model")
        if name.isdigit()
    ]
    return {
        slot: int(name.removeprefix(_VERSION_MARKER))
        for slot in slots
        for name in list_names(spark, slot)
        if name.startswith(_VERSION_MARKER)
    }
