"""Model storage shared by training and inference jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cellkpi.runtime.workspace import Output
from cellkpi.schemas import READINGS
from cellkpi.sources.tables import get_path_override, fingerprint_tables


@dataclass(frozen=True)
class ModelStore:
    """Store for models of one ``kind``, each saved as ``table`` in a training run directory.

    A job with a target saves its model there. Otherwise, runs are stored in the shared directory,
    keyed by a fingerprint of their training readings so a model is never reused for other data.
    """

    kind: str
    table: str

    def new_run(self, spark: SparkSession, source: str, target: str | None) -> Output:
        """Return the output directory for a new training run."""
        if target is not None:
            return Output(spark, str(target))
        return Output.of(spark, None, self._job(spark, source))

    def trained(
        self, spark: SparkSession, source: str, target: str | None, train_fn: Callable
    ) -> Output:
        """Return the latest run with a saved model, calling ``train_fn`` first if there is none.

        A path override for the model table in ``source`` takes precedence over ``target``.
        """
        target = get_path_override(source, self.table) or target
        if target is None:
            runs = Output.earlier(spark, self._job(spark, source))
        else:
            runs = [Output(spark, str(target))]
        run = next((run for run in runs if run.has(self.table)), None)
        if run is None:
            run = self.new_run(spark, source, target)
            train_fn(spark, source, run.folder)
        return run

    def _job(self, spark: SparkSession, source: str) -> str:
        return f"{self.kind}/{fingerprint_tables(spark, source, READINGS)}"
