"""Save and load trained models as JSON so that training and inference can run in separate jobs.

Model size depends on the training parameters, not the corpus. Rules and trees are stored as SQL
expressions that Spark evaluates, so treat model files as code and load only trusted ones.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from starkiln.errors import JobError
from starkiln.llm.crf import ChainModel
from starkiln.llm.language_id import Automaton
from starkiln.llm.secret_scan import SecretModel
from starkiln.llm.trees import Condition, Rule
from starkiln.sources.files import exists, read_text_file, write_text_atomically


@dataclass(frozen=True)
class ModelFormat:
    """Serialization format for a model type. Increment ``version`` when its features change."""

    kind: str
    version: int
    encode: Callable[[Any], Any]
    decode: Callable[[Any], Any]

    def save(self, spark: SparkSession, model: Any, path: str) -> None:
        """Write the model atomically. Raises ``JobError`` if the path already exists."""
        if exists(spark, path):
            raise JobError(f"{path} exists already")
        stored = {
            "kind": self.kind,
            "version": self.version,
            "model": self.encode(model),
        }
        write_text_atomically(
            spark, path, json.dumps(stored, default=lambda array: array.tolist())
        )

    def load(self, spark: SparkSession, path: str) -> Any:
        """Load a model exactly as saved. Raises ``JobError`` on a kind or version mismatch."""
        if not exists(spark, path):
            raise JobError(f"there is no model at {path}")
        stored = json.loads(read_text_file(spark, path))
        if (stored.get("kind"), stored.get("version")) != (self.kind, self.version):
            raise JobError(f"{path} holds no {self.kind} of version {self.version}")
        return self.decode(stored["model"])


def _deserialize_chain_model(stored: dict) -> ChainModel:
    return ChainModel(
        np.array(stored["weights"]), stored["bias"], np.array(stored["transitions"])
    )


def _deserialize_rules(stored: list) -> list[Rule]:
    return [
        Rule(tuple(Condition(**condition) for condition in rule["conditions"]))
        for rule in stored
    ]


def _deserialize_automata(stored: list) -> list[Automaton]:
    return [
        Automaton(language, size, np.array(edges, np.int32))
        for language, size, edges in stored
    ]


LINE_MODEL = ModelFormat("line model", 1, asdict, _deserialize_chain_model)
QUALITY_RULES = ModelFormat(
    "decision list", 1, lambda rules: list(map(asdict, rules)), _deserialize_rules
)
LANGUAGES = ModelFormat("language automata", 1, list, _deserialize_automata)
SECRET_FOREST = ModelFormat(
    "secret forest", 1, asdict, lambda stored: SecretModel(**stored)
)
