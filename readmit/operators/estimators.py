"""The encoder and the network as pyspark.ml stages, so they compose in a ``Pipeline``.

``ReadmissionEncoder`` fits :class:`readmit.operators.encoding.Preprocessor`
(medians, scaling, modes and category slots) and its model adds either the
dense ``features`` vector or the compact ``num``/``cat`` columns the network
reads. ``ReadmissionNetwork`` trains :class:`readmit.operators.mlp.MLPClassifier`
on the compact columns and its model adds ``probability`` and ``prediction``.
The compact ``cat`` column carries the encoded width in its metadata, so the
network needs no other input from the encoder.

All stages can be saved and loaded, alone or within a pipeline: settings lie in the stage's
metadata, fitted tables beside it as Parquet.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readmit.operators.encoding import Preprocessor
from readmit.operators.mlp import MLPClassifier, MLPModel


def feature_roles(df: DataFrame, exclude: tuple[str, ...]) -> tuple[list[str], list[str]]:
    """Numeric and categorical (string) columns of ``df`` outside ``exclude``."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    return ([f.name for f in fields if not isinstance(f.dataType, T.StringType)],
            [f.name for f in fields if isinstance(f.dataType, T.StringType)])


class StageWriter(MLWriter):
    """Saves what ``settings`` returns as metadata and the table of ``fitted`` as Parquet."""

    def __init__(self, stage: "SavedStage"):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, {"settings": self.stage.settings()})
        fitted = self.stage.fitted()
        if fitted is not None:
            fitted.write.parquet(f"{path}/fitted")


class StageReader(MLReader):
    def __init__(self, stage_type: type):
        super().__init__()
        self.stage_type = stage_type

    def load(self, path: str) -> "SavedStage":
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        read = lambda: self.sparkSession.read.parquet(f"{path}/fitted")
        stage = self.stage_type.restored(metadata["settings"], read)
        stage._resetUid(metadata["uid"])
        return stage


class SavedStage(MLWritable, MLReadable):
    """A stage that is made anew from its constructor's arguments and, if it is a model, a fitted table."""

    def settings(self) -> dict:
        """The constructor's arguments, as JSON holds them."""
        raise NotImplementedError

    def fitted(self) -> DataFrame | None:
        return None

    @classmethod
    def restored(cls, settings: dict, read) -> "SavedStage":
        return cls(**settings)

    def write(self) -> StageWriter:
        return StageWriter(self)

    @classmethod
    def read(cls) -> StageReader:
        return StageReader(cls)


class ReadmissionEncoder(SavedStage, Estimator):
    """Fits the encoder on every column but ``exclude`` (ids and label by default)."""

    def __init__(self, exclude=("encounter_id", "patient_nbr", "target"), layout: str = "dense"):
        super().__init__()
        if layout not in ("dense", "compact"):
            raise ValueError("layout must be 'dense' or 'compact'")
        self.exclude, self.layout = tuple(exclude), layout

    def settings(self) -> dict:
        return {"exclude": self.exclude, "layout": self.layout}

    def _fit(self, dataset: DataFrame) -> "ReadmissionEncoderModel":
        numeric, categorical = feature_roles(dataset, self.exclude)
        return ReadmissionEncoderModel(Preprocessor.fit(dataset, numeric, categorical),
                                       self.layout)


class ReadmissionEncoderModel(SavedStage, Model):
    """Adds ``features`` (dense) or ``num`` and ``cat`` (compact), keeping every column."""

    def __init__(self, prep: Preprocessor, layout: str = "dense"):
        super().__init__()
        self.prep, self.layout = prep, layout

    def settings(self) -> dict:
        return {"layout": self.layout}

    def fitted(self) -> DataFrame:
        return self.prep.to_frame(StageWriter(self).sparkSession)

    @classmethod
    def restored(cls, settings: dict, read) -> "ReadmissionEncoderModel":
        return cls(Preprocessor.from_frame(read()), **settings)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = list(dataset.columns)
        if self.layout == "dense":
            return self.prep.assemble(dataset, keep)
        out = self.prep.compact(dataset, keep)
        meta = {"dim": self.prep.dim, "n_numeric": len(self.prep.numeric)}
        return out.withColumn("cat", F.col("cat").alias("cat", metadata=meta))


class ReadmissionNetwork(SavedStage, Estimator):
    """Trains the network on compact encoder output; keyword arguments go to the trainer."""

    def __init__(self, labelCol: str = "target", keyCol: str = "encounter_id", **trainer_args):
        super().__init__()
        self.labelCol, self.keyCol, self.trainer_args = labelCol, keyCol, trainer_args

    def settings(self) -> dict:
        return {"labelCol": self.labelCol, "keyCol": self.keyCol, **self.trainer_args}

    def _fit(self, dataset: DataFrame) -> "ReadmissionNetworkModel":
        meta = dataset.schema["cat"].metadata
        trainer = MLPClassifier(**self.trainer_args)
        model = trainer.fit(dataset, self.labelCol, self.keyCol, meta["dim"], meta["n_numeric"])
        return ReadmissionNetworkModel(model)


class ReadmissionNetworkModel(SavedStage, Model):
    """Adds ``probability`` and ``prediction`` and drops the compact columns."""

    def __init__(self, model: MLPModel):
        super().__init__()
        self.model = model

    def settings(self) -> dict:
        return {"n_numeric": self.model.n_numeric, "threshold": self.model.threshold, "loss_history": self.model.loss_history}

    def fitted(self) -> DataFrame:
        return self.model.weights_frame(StageWriter(self).sparkSession)

    @classmethod
    def restored(cls, settings: dict, read) -> "ReadmissionNetworkModel":
        model = MLPModel.from_weights_frame(read(), settings["n_numeric"], settings["threshold"])
        model.loss_history = [tuple(epoch) for epoch in settings["loss_history"]]
        return cls(model)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = [c for c in dataset.columns if c not in ("num", "cat")]
        return self.model.probability(dataset, keep)
