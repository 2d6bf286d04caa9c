"""Run dependent steps with checkpoints so that a restart resumes where the last run stopped."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from orderloom.plans.sql_jobs import SqlJob
from orderloom.sources.sinks import read_document, table_exists, write_document

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """An idempotent unit of work that writes its result to ``output``.

    ``definition`` describes what the step computes; changing it invalidates the step's checkpoint.
    """

    name: str
    run: Callable[[], object]
    output: str
    definition: str = ""


def run_steps(
    spark: SparkSession, steps: Sequence[Step], checkpoint_dir: str
) -> list[str]:
    """Run the unfinished steps in order and return their names.

    Each completed step writes a marker to ``checkpoint_dir`` with the run ID of the preceding step,
    so rerunning a step also reruns all downstream steps. Use a new directory to start from scratch.
    """
    executed_steps, upstream_run_id = [], None
    for step in steps:
        marker_path = f"{checkpoint_dir}/{step.name}"
        fingerprint = {"definition": step.definition, "after": upstream_run_id}
        marker = (
            read_document(spark, marker_path)
            if table_exists(spark, marker_path)
            else None
        )
        if (
            marker
            and marker["basis"] == fingerprint
            and table_exists(spark, step.output)
        ):
            log.info("step %s is finished already", step.name)
        else:
            log.info("running step %s", step.name)
            step.run()
            marker = {"basis": fingerprint, "run": uuid.uuid4().hex}
            write_document(spark, marker_path, marker)
            executed_steps.append(step.name)
        upstream_run_id = marker["run"]
    return executed_steps


def run_sql_chain(
    spark: SparkSession, jobs: Mapping[str, SqlJob], checkpoint_dir: str
) -> list[str]:
    """Run named SQL jobs with ``run_steps``. Outputs are committed atomically, so no job reads a partial result."""
    steps = [
        Step(name, partial(job.run, spark), job.destination, repr(job))
        for name, job in jobs.items()
    ]
    return run_steps(spark, steps, checkpoint_dir)
