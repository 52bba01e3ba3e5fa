"""Deterministic train/holdout split and holdout metric reporting."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import md5, substring

from scholarspark.runtime.files import Files, join
from scholarspark.runtime.records import to_json_document
from scholarspark.schemas import KEY

_log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return a predicate that selects 25% of works by key hash, keeping the split stable across loads."""
    return substring(md5(KEY), 1, 1) <= "3"


def report_holdout_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the held-out figures and keep them as ``quality.json`` in the model's folder."""
    _log.info("held-out quality of %s: %s", model_dir, metrics)
    Files(spark).create_text(join(model_dir, "quality.json"), to_json_document(metrics))
