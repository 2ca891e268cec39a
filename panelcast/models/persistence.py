"""Save and load fitted models, including their preprocessing, in MLlib format."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession


def save_model(spark: SparkSession, model: Transformer, path: str) -> None:
    """Save the model as a pipeline so it can be loaded without knowing its type. ``path`` must not already exist."""
    pipeline = model if isinstance(model, PipelineModel) else PipelineModel([model])
    pipeline.write().session(spark).save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)
