"""Save and load models together with their feature encoding."""

from __future__ import annotations

import json
from dataclasses import asdict, fields
from typing import Any

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel

from hearthstat.ml.features import Encoding
from hearthstat.ml.forest import Forest
from hearthstat.ml.scoring import Model
from hearthstat.sources.workspace import Workspace

_MODEL_CLASSES = {model_class.__name__: model_class for model_class in Model.__args__}


def save_model(workspace: Workspace, name: str, trained: Model, **metadata: Any) -> str:
    """Write and register ``models/<name>.json``. A ``Forest``'s trees are saved alongside it in Spark ML format."""
    document = {field.name: getattr(trained, field.name) for field in fields(trained)}
    document |= {"kind": type(trained).__name__, "encoding": asdict(trained.encoding)}
    if isinstance(trained, Forest):
        with workspace.new_version(f"models/{name}_trees") as version:
            trained.trees.save(version.path)
        document["trees"] = workspace.relative(version.path)
    text = json.dumps(document, default=np.ndarray.tolist)
    return workspace.publish_text(
        f"models/{name}.json", text, "model", **({"model": name} | metadata)
    )


def load_model(workspace: Workspace, name: str) -> Model:
    document = workspace.read_json(f"models/{name}.json")
    model_class = _MODEL_CLASSES[document.pop("kind")]
    document["encoding"] = Encoding(**document["encoding"])
    if model_class is Forest:
        document["trees"] = RandomForestRegressionModel.load(
            workspace.folder.path(document["trees"])
        )
    arrays = {
        field.name: np.array(document[field.name])
        for field in fields(model_class)
        if field.type == "np.ndarray"
    }
    return model_class(**(document | arrays))
