"""Save and load trained models so that later corpora can be scored consistently without retraining.

Each model is stored as a small Parquet table with one row per field, at any path Spark can access. The table contains
only JSON and plain arrays, so loading a model cannot execute arbitrary code.
"""

from __future__ import annotations

import io
import json
from dataclasses import fields

import numpy as np
from pyspark.sql import Row, SparkSession

from starcube.llm.language_id import ByteNetwork
from starcube.llm.quality_classifier import QualityModel
from starcube.llm.toxicity import Lexicon

Model = ByteNetwork | Lexicon | QualityModel

_SCHEMA = "kind string, field string, as_json string, as_array binary, as_arrays array<binary>"


def _packed(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.load(io.BytesIO(packed), allow_pickle=False)


def _serialize_field(value: object) -> tuple:
    if isinstance(value, np.ndarray):
        return None, _packed(value), None
    if isinstance(value, list) and all(isinstance(item, np.ndarray) for item in value):
        return None, None, list(map(_packed, value))
    return json.dumps(value), None, None


def _deserialize_field(row: Row) -> object:
    if row.as_array is not None:
        return _unpacked(row.as_array)
    if row.as_arrays is not None:
        return list(map(_unpacked, row.as_arrays))
    value = json.loads(row.as_json)
    return tuple(value) if isinstance(value, list) else value


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` to a new directory. Fails if ``path`` already exists."""
    rows = [
        (type(model).__name__, field, *_serialize_field(value))
        for field, value in vars(model).items()
    ]
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``. Raises ``ValueError`` if the stored type is not ``model_class``."""
    rows = spark.read.schema(_SCHEMA).parquet(path).take(len(fields(model_class)))
    if {row.kind for row in rows} != {model_class.__name__}:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return model_class(**{row.field: _deserialize_field(row) for row in rows})
