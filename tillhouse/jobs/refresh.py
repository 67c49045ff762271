"""Restartable daily refresh of Bronze, Silver and Gold from the raw files.

Run state is checkpointed to Gold's ``_runs`` directory when an attempt starts and after each layer.
A restart needs only that checkpoint. It skips completed layers and fully rebuilds the incomplete
one, so the five Gold tables always end up built from the same Silver data.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.layers import Layers, RawInputs, ingest, publish, transform
from tillhouse.jobs.summaries import summarize_layers
from tillhouse.sources.files import Location, validate_paths
from tillhouse.sources.ledger import Ledger


@dataclass(frozen=True)
class RunState:
    """Checkpointed refresh state. ``finished`` maps each layer to the attempt that wrote it."""

    number: int
    inputs: RawInputs
    layers: Layers
    attempt: int = 1
    finished: dict[str, int] = field(default_factory=dict)

    @property
    def is_complete(self) -> bool:
        """Whether the final layer, Gold, has been written."""
        return "gold" in self.finished


def refresh(
    spark: SparkSession,
    inputs: RawInputs,
    layers: Layers,
    *,
    one_by_one: bool = False,
    on_stored: Callable[[str], None] = lambda name: None,
) -> RunState:
    """Start a new run that overwrites every layer. If one fails, downstream layers do not run.

    ``on_stored`` is called with each dataset's name after it is written. For ``one_by_one``, see
    :func:`~tillhouse.jobs.layers.publish`.
    """
    validate_paths(spark, inputs.paths, asdict(layers))
    previous_run = load_last_run(spark, layers.gold)
    run = RunState(
        number=previous_run.number + 1 if previous_run else 1,
        inputs=replace(inputs, **_to_absolute_paths(spark, inputs.paths)),
        layers=Layers(**_to_absolute_paths(spark, asdict(layers))),
    )
    return _run_attempt(spark, run, one_by_one, on_stored)


def restart(
    spark: SparkSession,
    gold_path: str,
    *,
    one_by_one: bool = False,
    on_stored: Callable[[str], None] = lambda name: None,
) -> RunState:
    """Resume the latest run from its checkpoint. A completed run is returned unchanged."""
    run = load_last_run(spark, gold_path)
    if run is None:
        raise FileNotFoundError(f"no refresh is recorded under {gold_path}")
    if run.is_complete:
        return run
    return _run_attempt(
        spark, replace(run, attempt=run.attempt + 1), one_by_one, on_stored
    )


def load_last_run(spark: SparkSession, gold_path: str) -> RunState | None:
    """Return the latest run's state, or ``None`` if no run is recorded."""
    state = _runs(spark, gold_path).last()
    if not state:
        return None
    nested_fields = {
        "inputs": RawInputs(**state["inputs"]),
        "layers": Layers(**state["layers"]),
    }
    return RunState(**{**state, **nested_fields})


def summarize_run(spark: SparkSession, run: RunState) -> DataFrame:
    """Return each dataset's row count, control total and attempt number for a completed run."""
    dataset = F.col("dataset")
    attempt_number = (
        F.when(dataset == "bronze", run.finished["bronze"])
        .when(dataset == "silver", run.finished["silver"])
        .otherwise(run.finished["gold"])
    )
    return summarize_layers(spark, run.layers).withColumn("written_in", attempt_number)


def _run_attempt(
    spark: SparkSession,
    run: RunState,
    one_by_one: bool,
    on_stored: Callable[[str], None],
) -> RunState:
    paths = run.layers
    run_log = _runs(spark, paths.gold)
    run_log.append(**asdict(run))

    def mark_finished(layer: str) -> RunState:
        updated_run = replace(run, finished={**run.finished, layer: run.attempt})
        run_log.append(**asdict(updated_run))
        return updated_run

    if "bronze" not in run.finished:
        ingest(spark, run.inputs, paths.bronze)
        run = mark_finished("bronze")
        on_stored("bronze")
    if "silver" not in run.finished:
        transform(spark, paths.bronze, paths.silver)
        run = mark_finished("silver")
        on_stored("silver")
    publish(spark, paths.silver, paths.gold, one_by_one=one_by_one, on_stored=on_stored)
    return mark_finished("gold")


def _runs(spark: SparkSession, gold_path: str) -> Ledger:
    return Ledger(spark, f"{gold_path}/_runs")


def _to_absolute_paths(spark: SparkSession, paths: dict[str, str]) -> dict[str, str]:
    return {name: Location(spark, path).absolute() for name, path in paths.items()}
