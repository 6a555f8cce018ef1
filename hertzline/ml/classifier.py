"""The anomaly classifier: a station index and a random forest, saved as one versioned model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline.ml.features import FEATURES, label_distribution, split, with_features
from hertzline.ml.forest import fit_forest, training_examples, with_probability
from hertzline.ml.station_index import StationIndex
from hertzline.operators.detectors import DECISION_THRESHOLD
from hertzline.schemas import DOUBLE, INT, LONG, STRING, build_schema, create_local_df
from hertzline.session import run_concurrently
from hertzline.settings import TrainingSettings
from hertzline.sources.folders import Folder, parse_version_number

_LABEL_COUNT_SCHEMA = build_schema(label=INT, row_count=LONG)
_IMPORTANCE_SCHEMA = build_schema(
    feature=STRING, feature_no=INT, importance=DOUBLE, place=INT
)


class TooFewLabelsError(ValueError):
    """Raised when the training data does not contain both normal and anomalous readings."""


def require_both_labels(rows: DataFrame) -> dict[int, int]:
    """Return the row count per label. Raise ``TooFewLabelsError`` if either label is missing."""
    counts = {row.label: row.row_count for row in label_distribution(rows).collect()}
    if len(counts) < 2:
        raise TooFewLabelsError(
            f"training needs both labels, but the rows per label are {counts}"
        )
    return counts


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted classifier. ``label_counts`` covers the full dataset, including the test split."""

    stations: StationIndex
    forest: RandomForestClassificationModel
    label_counts: dict[int, int] | None = None
    version: int | None = None

    @classmethod
    def fit_each(
        cls, rows: DataFrame, param_grid: Sequence[TrainingSettings]
    ) -> list["AnomalyModel"]:
        """Fit one model per ``param_grid`` entry on all labelled rows, preprocessing them once."""
        stations = StationIndex.fit(rows)
        max_rows = min(settings.max_training_rows for settings in param_grid)
        with training_examples(
            stations.encode(rows), stations.rows, FEATURES, max_rows
        ) as examples:
            return [
                cls(
                    stations,
                    fit_forest(
                        examples, settings.trees, settings.max_depth, settings.seed
                    ),
                )
                for settings in param_grid
            ]

    @classmethod
    def fit(cls, rows: DataFrame, settings: TrainingSettings) -> "AnomalyModel":
        """Fit a model on all labelled rows."""
        return cls.fit_each(rows, [settings])[0]

    @classmethod
    def train(
        cls, rows: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> "AnomalyModel":
        """Validate the labels, then fit on the training split."""
        counts = require_both_labels(rows)
        train_rows, _ = split(rows, settings)
        return replace(cls.fit(train_rows, settings), label_counts=counts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        """Load the latest model version saved under ``path``."""
        versions = Folder(spark, path).versions()
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {path}")
        folder = versions[-1]
        stations, forest, label_counts = run_concurrently(
            spark,
            [
                lambda: StationIndex.load(spark, (folder / "stations").path),
                lambda: RandomForestClassificationModel.load((folder / "forest").path),
                spark.read.schema(_LABEL_COUNT_SCHEMA)
                .parquet((folder / "labels").path)
                .collect,
            ],
        )
        return cls(
            stations,
            forest,
            dict(map(tuple, label_counts)),
            parse_version_number(folder),
        )

    def save(self, path: str) -> "AnomalyModel":
        """Save a new model version. The previous one stays current until the write completes."""
        spark = self.stations.table.sparkSession
        label_counts = create_local_df(
            spark, (self.label_counts or {}).items(), _LABEL_COUNT_SCHEMA
        )

        def write(folder: str) -> None:
            writers = [
                lambda: self.stations.save(f"{folder}/stations"),
                lambda: self.forest.save(f"{folder}/forest"),
                lambda: label_counts.write.parquet(f"{folder}/labels"),
            ]
            run_concurrently(spark, writers)

        return replace(
            self, version=parse_version_number(Folder(spark, path).replace(write))
        )

    @property
    def history_rows(self) -> int:
        """The number of labelled rows across the training and test splits."""
        return sum((self.label_counts or {}).values())

    def score(self, readings: DataFrame) -> DataFrame:
        """Add features, ``p_anom`` and ``prediction``. Readings must have no missing measurements."""
        examples = self.stations.encode(with_features(readings))
        scored = with_probability(examples, self.forest, FEATURES, "p_anom")
        return scored.withColumn(
            "prediction", (F.col("p_anom") > DECISION_THRESHOLD).cast("int")
        )

    def feature_importance(self) -> DataFrame:
        """Return the features ranked by normalized impurity-based importance."""
        importances = self.forest.featureImportances.toArray().tolist()
        ranking = sorted(range(len(FEATURES)), key=lambda i: -importances[i])
        rows = [
            (FEATURES[i], i, importances[i], rank)
            for rank, i in enumerate(ranking, start=1)
        ]
        return create_local_df(
            self.stations.table.sparkSession, rows, _IMPORTANCE_SCHEMA
        )
