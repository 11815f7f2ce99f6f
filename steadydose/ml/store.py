"""Model persistence, keyed by target score."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.ml.util import JavaMLWritable
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import SparkSession

from steadydose.ml.encoding import TargetEncoder, FeatureEncoding
from steadydose.ml.leaves import TreeRules
from steadydose.ml.model import ScoreModel
from steadydose.schemas import BEHAVIOUR_SCORES
from steadydose.session import run_concurrently
from steadydose.sources.commits import CommitLog
from steadydose.sources.folder import Folder

log = logging.getLogger(__name__)

_LEARNER_DIR = "learner"
_ENCODER_FILE = "encoder.json"
_LEVELS_DIR = "levels"
_LEVEL_SCHEMA = "feature string, level string, value double"


class _LoadedLearner(JavaModel, JavaMLWritable):
    """A generic wrapper for a loaded MLlib model.

    PySpark's model classes wrap every tree in an ensemble, which is slower than loading the model.
    """


def model_name(target: str) -> str:
    """Return the saved model name for a target score."""
    return f"{target}_predictor"


class ModelStore:
    """Stores models under ``location``. A new version becomes current only once fully written."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, str(location))

    def has(self, target: str) -> bool:
        """Return whether a saved model exists for ``target``."""
        return bool(self._versions(target).current())

    def save(self, target: str, model: ScoreModel) -> str:
        """Save ``model`` for ``target``, with its feature names and categories; return its path."""
        with self._versions(target).publish() as folder:
            PipelineModel([model.learner]).save((folder / _LEARNER_DIR).path)
            model.encoder.levels.write.parquet((folder / _LEVELS_DIR).path)
            inputs = list(map(asdict, model.encoder.inputs))
            row_count = model.encoder.row_count
            trees = list(map(asdict, model.trees))
            metadata = {"inputs": inputs, "row_count": row_count, "trees": trees}
            folder.write_note(_ENCODER_FILE, json.dumps(metadata))
        log.info("Saved %s in %s", model_name(target), self.folder.path)
        return folder.path

    def load(self, target: str) -> ScoreModel:
        """Load the latest model for ``target``, regardless of its algorithm."""
        versions = self._versions(target).current()
        if not versions:
            raise FileNotFoundError(
                f"No model {model_name(target)} in {self.folder.path}"
            )
        folder = versions[-1].folder
        pipeline = self.spark._jvm.org.apache.spark.ml.PipelineModel.load(
            (folder / _LEARNER_DIR).path
        )
        metadata = json.loads(folder.read_note(_ENCODER_FILE))
        levels_df = self.spark.read.schema(_LEVEL_SCHEMA).parquet(
            (folder / _LEVELS_DIR).path
        )
        encoder = TargetEncoder(
            [FeatureEncoding(**item) for item in metadata["inputs"]],
            levels_df,
            metadata["row_count"],
        )
        trees = [TreeRules(**item) for item in metadata.get("trees", [])]
        return ScoreModel(encoder, _LoadedLearner(pipeline.stages()[0]), trees)

    def load_all(
        self, targets: Sequence[str] = BEHAVIOUR_SCORES
    ) -> dict[str, ScoreModel]:
        """Load the models for ``targets`` concurrently."""
        return dict(
            zip(targets, run_concurrently(self.spark, self.load, targets), strict=True)
        )

    def _versions(self, target: str) -> CommitLog:
        return CommitLog(self.folder / model_name(target))
