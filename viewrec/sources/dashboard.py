"""Read and write the dashboard's JSON metric files: a snapshot and one time series per metric."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.sources import files
from viewrec.sources.store import Store

# Dashboard names for the metric columns, in display order, and the start date shown in series labels.
METRIC_NAMES = {
    "precision": "Precision",
    "recall": "Recall",
    "map_at_k": "MAP",
    "mar_at_k": "MAR",
    "test_diversity": "test_Diversity",
    "all_diversity": "all_Diversity",
}
SERIES_START = "2023.08.01"

Metrics = Mapping[str, float | None]

_METRIC_POINT_SCHEMA = pa.schema(
    {
        "run_year": pa.int32(),
        "run_week": pa.int32(),
        "metric": pa.string(),
        "log_rows": pa.int64(),
        "watched_pairs": pa.int64(),
        "value": pa.float64(),
    }
)


def write_snapshot(spark: SparkSession, path: str, metrics: Metrics) -> None:
    """Overwrite the snapshot file with the six metric names and their current values."""
    values = [metrics[column] for column in METRIC_NAMES]
    files.write_json(
        spark, path, {"columns": list(METRIC_NAMES.values()), "values": values}
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot file into a DataFrame with `metric` and `value` columns."""
    snapshot_df = spark.read.json(
        path,
        "columns array<string>, values array<double>",
        multiLine=True,
        mode="FAILFAST",
    )
    return snapshot_df.select(F.inline(F.arrays_zip("columns", "values"))).toDF(
        "metric", "value"
    )


class MetricHistory:
    """Stores one data point per year, week and metric, mirrored to one JSON time series file per metric.

    The history also serves as the week cursor: a week is complete once its points are committed. With only six
    values per week, it is small enough to store in the commit metadata. Series files that already exist in the
    directory when the history is initialized keep their values, and new points are appended.
    """

    def __init__(
        self, spark: SparkSession, folder: str, series_start: str = SERIES_START
    ):
        self._store = Store(spark, folder)
        self._series_start = series_start

    @property
    def _points(self) -> list[dict]:
        return self._store.state.get("points", [])

    def last_finished(self) -> tuple[int, int | None] | None:
        """Return the latest committed `(week, year)`, or None if the history is empty."""
        return (
            (self._points[-1]["run_week"], self._points[-1].get("run_year"))
            if self._points
            else None
        )

    def record(
        self,
        run_week: int,
        metrics: Metrics,
        run_year: int | None = None,
        **row_counts: int,
    ) -> None:
        """Add a week's points, replacing any existing ones. `row_counts` may include `log_rows` and `watched_pairs`.

        Series files are rebuilt from the committed points and the commit happens last, so retrying an
        interrupted run is idempotent and leaves one point per week in each series.
        """
        if "inherited" not in self._store.state:
            self._store.change().commit(inherited=self._existing_series())
        points = [
            point
            for point in self._points
            if (point["run_week"], point.get("run_year")) != (run_week, run_year)
        ]
        points += [
            {
                "run_year": run_year,
                "run_week": run_week,
                "metric": METRIC_NAMES[column],
                "value": value,
            }
            | row_counts
            for column, value in metrics.items()
        ]
        points.sort(key=lambda point: (point.get("run_year") or 0, point["run_week"]))
        for name in dict.fromkeys(point["metric"] for point in points):
            values = [[point["value"]] for point in points if point["metric"] == name]
            series = {
                "columns": [[f"{name}({self._series_start})"]],
                "values": self._store.state["inherited"].get(name, []) + values,
            }
            files.write_json(self._store.spark, self._series_path(name), series)
        self._store.change().commit(points=points)

    def read(self) -> DataFrame:
        """Return the committed points: `run_year`, `run_week`, `metric`, `log_rows`, `watched_pairs`, `value`."""
        return self._store.spark.createDataFrame(
            pa.Table.from_pylist(self._points, _METRIC_POINT_SCHEMA)
        )

    def _series_path(self, name: str) -> str:
        return f"{self._store.root}/{name.lower()}.json"

    def _existing_series(self) -> dict[str, list]:
        spark = self._store.spark
        existing_metrics = [
            name
            for name in METRIC_NAMES.values()
            if files.exists(spark, self._series_path(name))
        ]
        return {
            name: files.read_json(spark, self._series_path(name))["values"]
            for name in existing_metrics
        }
