"""Versioned model storage.

A model's folder holds numbered versions, each a Spark ML ``PipelineModel`` plus a summary file. The summary is
written last and atomically as a commit marker, and readers load the highest committed version. An interrupted save
therefore leaves the previous version current, and there is no point during a save when it is unavailable.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from latebird.errors import RefusedInput
from latebird.models.least_squares import LinearFit
from latebird.models.tuning import Metrics, TunedModel
from latebird.session import run_concurrently
from latebird.sources.storage import (
    exists,
    create_folder,
    read_text,
    remove_owned_folder,
    list_subfolders,
    write_new_text,
)

SUMMARY_FILE = "summary.json"

_VERSION_PREFIX = "version-"

# Versions saved by this process, keyed by model path. The last two are retained, as the older may still have readers.
_own_versions: dict[str, list[str]] = defaultdict(list)


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    suffixes = (
        name.removeprefix(_VERSION_PREFIX)
        for name in list_subfolders(spark, path)
        if name.startswith(_VERSION_PREFIX)
    )
    return sorted(
        (int(suffix) for suffix in suffixes if suffix.isdecimal()), reverse=True
    )


def get_latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version's path for ``PipelineModel.load``, or None if there is none."""
    folders = (
        f"{path}/{_VERSION_PREFIX}{version}"
        for version in _list_version_numbers(spark, path)
    )
    return next(
        (folder for folder in folders if exists(spark, f"{folder}/{SUMMARY_FILE}")),
        None,
    )


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return True if ``path`` contains a committed model version."""
    return get_latest_version_path(spark, path) is not None


def publish(
    spark: SparkSession, model: PipelineModel, summary: dict, path: str
) -> None:
    """Save a pipeline and its summary as the next version under ``path``."""
    folder = create_folder(
        spark,
        f"{path}/{_VERSION_PREFIX}{max(_list_version_numbers(spark, path), default=0) + 1}",
    )
    model.write().overwrite().save(folder)
    write_new_text(spark, f"{folder}/{SUMMARY_FILE}", json.dumps(summary, indent=2))
    _own_versions[path].append(folder)
    if (
        len(_own_versions[path]) > 2
        and (oldest := _own_versions[path].pop(0)) not in _own_versions[path]
    ):
        remove_owned_folder(spark, oldest)


def load_published(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """Load the most recently published pipeline and its summary."""
    folder = get_latest_version_path(spark, path)
    if not folder:
        raise RefusedInput("no_saved_model", path)
    return PipelineModel.load(folder), json.loads(
        read_text(spark, f"{folder}/{SUMMARY_FILE}")
    )


def save_model(spark: SparkSession, tuned: TunedModel, path: str) -> None:
    """Save a tuned model with its metrics and any linear terms, superseding earlier versions."""
    terms = tuned.linear.terms() if tuned.linear else []
    publish(
        spark,
        tuned.model,
        {"features": tuned.features, "metrics": asdict(tuned.metrics), "terms": terms},
        path,
    )


def load_model(spark: SparkSession, path: str) -> TunedModel:
    """Load a model written by :func:`save_model`, using only the files under ``path``."""
    model, summary = load_published(spark, path)
    linear = LinearFit.from_terms(summary["terms"]) if summary["terms"] else None
    return TunedModel(model, summary["features"], Metrics(**summary["metrics"]), linear)


def save_models(
    spark: SparkSession, models: Mapping[str, TunedModel], model_dir: str
) -> None:
    """Save each model to ``<model_dir>/<name>``."""
    run_concurrently(
        spark,
        [
            partial(save_model, spark, tuned, f"{model_dir}/{name}")
            for name, tuned in models.items()
        ],
    )


def load_models(
    spark: SparkSession, names: Sequence[str], model_dir: str
) -> dict[str, TunedModel]:
    """Load each named model from ``<model_dir>/<name>``."""
    models = run_concurrently(
        spark, [partial(load_model, spark, f"{model_dir}/{name}") for name in names]
    )
    return dict(zip(names, models))
