"""A persistable Spark ML scoring pipeline for raw metadata: tabular preprocessing and per-fold boosted trees.

``build_scoring_pipeline().fit(train_df)`` returns a ``PipelineModel``. The saved model contains the medians, category
codes and trees, so a later session can load it with ``PipelineModel.load`` and score new lesions without the training
data. The stages can also be used in custom pipelines.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.plans.features import (
    CODE_COLUMNS,
    derived_features,
    encode_categories,
    impute_measures,
    fit_category_codes,
    fit_medians,
)
from foldwright.plans.ingestion import load_valid_records
from foldwright.plans.training_sets import FOLDS, shuffled_folds
from foldwright.plans.trees import (
    MISSING_SENTINEL,
    TreeSettings,
    assemble_training_set,
    fit_fold_models,
)
from foldwright.sources.schemas import MEASURES, check_schemas
from foldwright.sources.storage import find_latest_run, new_run_folder


class _PersistableStage(DefaultParamsReadable, DefaultParamsWritable):
    """Mixin for pipeline stages that are saved and loaded with their params."""


class MedianImputer(Estimator, _PersistableStage):
    """Computes the exact median of each measure. Spark's ``Imputer`` approximates it and fails on all-null columns."""

    def _fit(self, train_df: DataFrame) -> "MedianImputerModel":
        return MedianImputerModel(dict(fit_medians(train_df).collect()))


class MedianImputerModel(Model, _PersistableStage):
    """Imputes null and NaN measures with the training medians. A measure with no training values stays null."""

    medians = Param(Params._dummy(), "medians", "the training median of each measure")

    def __init__(self, medians: dict[str, float] | None = None):
        super().__init__()
        self._set(medians=medians or {})

    def _transform(self, df: DataFrame) -> DataFrame:
        return impute_measures(df, self.getOrDefault(self.medians))


class DerivedFeatures(Transformer, _PersistableStage):
    """Adds the 40 derived shape, colour, position and age features."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*df.select(*derived_features()).columns).select(
            "*", *derived_features()
        )


class CategoryEncoder(Estimator, _PersistableStage):
    """Fits a value-to-code mapping for each of the five categorical columns."""

    def _fit(self, train_df: DataFrame) -> "CategoryCoderModel":
        return CategoryCoderModel(fit_category_codes(train_df))


class _CategoryEncoderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.write.parquet(f"{path}/codes")


class _CategoryEncoderModelReader(DefaultParamsReader):
    def load(self, path: str) -> "CategoryCoderModel":
        model = super().load(path)
        model.codes = self.sparkSession.read.parquet(f"{path}/codes")
        return model


class CategoryCoderModel(Model, _PersistableStage):
    """Encodes the categorical columns using the ``codes`` lookup table.

    The lookup table is kept as a DataFrame and saved as Parquet, regardless of cardinality.
    """

    def __init__(self, codes: DataFrame | None = None):
        super().__init__()
        self.codes = codes

    def _transform(self, df: DataFrame) -> DataFrame:
        return encode_categories(df, self.codes)

    def write(self) -> DefaultParamsWriter:
        return _CategoryEncoderModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _CategoryEncoderModelReader(cls)


class TreeFeatureAssembler(Transformer, HasInputCols, _PersistableStage):
    """Assembles the input columns into an ``inputs`` array and a ``features`` vector for the tree models.

    Nulls are preserved in ``inputs`` and replaced with ``MISSING_SENTINEL`` in ``features``.
    """

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))

    def _transform(self, df: DataFrame) -> DataFrame:
        inputs_df = df.withColumn(
            "inputs", F.array(*self.getInputCols()).cast("array<double>")
        )
        filled_inputs = F.transform(
            "inputs", lambda value: F.coalesce(value, F.lit(MISSING_SENTINEL))
        )
        return inputs_df.withColumn("features", array_to_vector(filled_inputs))


class ProbabilityAverager(Transformer, HasInputCols, _PersistableStage):
    """Replaces the probability columns with ``score``, the mean positive-class probability.

    The score is null if there are no input columns.
    """

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))

    def _transform(self, df: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        total = sum((vector_to_array(name)[1] for name in columns), F.lit(0.0))
        return df.withColumn("score", F.try_divide(total, F.lit(len(columns)))).drop(
            *columns
        )


class FoldEnsembleClassifier(Estimator, _PersistableStage):
    """Fits one boosted tree model per patient fold on preprocessed lesions and averages their predictions.

    Models are trained as in ``train_boosted_trees_cv``. Folds whose training set is missing a class are skipped.
    """

    folds = Param(Params._dummy(), "folds", "the number of patient folds")
    settings = Param(Params._dummy(), "settings", "the fields of TreeSettings")

    def __init__(self, folds: int = FOLDS, settings: TreeSettings = TreeSettings()):
        super().__init__()
        self._set(folds=folds, settings=asdict(settings))

    def _fit(self, train_df: DataFrame) -> PipelineModel:
        folds = self.getOrDefault(self.folds)
        settings = TreeSettings(**self.getOrDefault(self.settings))
        feature_cols = [
            *MEASURES,
            *train_df.select(*derived_features()).columns,
            *CODE_COLUMNS.values(),
        ]
        features_df = train_df.select("image_id", "patient_id", "target", *feature_cols)
        assembled_df = assemble_training_set(
            shuffled_folds(features_df, folds, settings.seed)
        )
        fold_models = fit_fold_models(assembled_df, range(folds), settings)
        models = [
            model.setProbabilityCol(f"probability_{fold}")
            for fold, model in fold_models.items()
            if model is not None
        ]
        averager = ProbabilityAverager([model.getProbabilityCol() for model in models])
        return PipelineModel([TreeFeatureAssembler(feature_cols), *models, averager])


def build_scoring_pipeline(
    folds: int = FOLDS, settings: TreeSettings = TreeSettings()
) -> Pipeline:
    """Build a pipeline to fit on raw labelled metadata. Its model adds the 79 ``inputs`` and ``score`` to raw rows."""
    return Pipeline(
        stages=[
            MedianImputer(),
            CategoryEncoder(),
            DerivedFeatures(),
            FoldEnsembleClassifier(folds, settings),
        ]
    )


def load_scorer(spark: SparkSession, scorer_dir: str) -> PipelineModel:
    """Load the latest scoring model that ``score_delivered_lesions`` saved under ``scorer_dir``."""
    return PipelineModel.load(
        f"{find_latest_run(spark, scorer_dir, 'scorer_settings')}/scorer"
    )


def score_delivered_lesions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer_dir: str | None = None,
    csv_dir: str | None = None,
    folds: int = FOLDS,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score every valid ingested record with the saved model and include its 79 input ``features``.

    If ``scorer_dir`` points to a previous output directory of this job, its model is reused and the training data is
    not read. Otherwise, a model is fitted with ``folds`` and ``settings`` and saved as ``scorer``. Records are read
    from the CSV files in ``csv_dir`` if provided. Writes results to ``scores`` and rejected records to ``quarantine``.
    """
    run_dir = new_run_folder(spark, output_dir)
    if scorer_dir:
        scorer = load_scorer(spark, scorer_dir)
    else:
        train_df = spark.read.parquet(f"{data_dir}/train_metadata.parquet")
        check_schemas(train_metadata=train_df)
        build_scoring_pipeline(folds, settings).fit(train_df).save(f"{run_dir}/scorer")
        # The settings table is a completion marker: it tells later runs that the model was fully saved.
        settings_cols = {
            name: F.lit(value)
            for name, value in {"folds": folds, **asdict(settings)}.items()
        }
        spark.range(1, numPartitions=1).withColumns(settings_cols).drop(
            "id"
        ).write.parquet(f"{run_dir}/scorer_settings")
        scorer = PipelineModel.load(f"{run_dir}/scorer")

    records_df = load_valid_records(spark, csv_dir, data_dir, run_dir).select(
        "file_name", "line_no", "record.*"
    )
    scores_df = scorer.transform(records_df).select(
        "file_name", "line_no", "image_id", "target", "inputs", "score"
    )
    scores_df.withColumnRenamed("inputs", "features").write.parquet(f"{run_dir}/scores")
    return spark.read.parquet(f"{run_dir}/scores")


def score_raw_metadata(
    spark: SparkSession,
    data_dir: str,
    scorer_dir: str,
    output_dir: str | None = None,
    table: str = "test_metadata",
) -> DataFrame:
    """Score a labelled or unlabelled raw metadata table with the model saved in ``scorer_dir``. Writes ``scores``."""
    run_dir = new_run_folder(spark, output_dir)
    lesions_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    check_schemas(test_metadata=lesions_df)
    load_scorer(spark, scorer_dir).transform(lesions_df).select(
        "image_id", "score"
    ).write.parquet(f"{run_dir}/scores")
    return spark.read.parquet(f"{run_dir}/scores")
