"""A state machine that applies interleaved records and CDC events to a row, one step at a time.

Runs inside tasks, on steps that Spark has partitioned and sorted. It keeps state for one row at a time.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_TIMESTAMP = -(2**63)

# A row's parts (column groups). Each step carries its own values, which may overwrite any or none of them.
PARTS = CONTENT, DELETION, REACTIVATION = "content", "deletion", "reactivation"


class Step(NamedTuple):
    """The fields needed to evaluate a step. Timestamps are in microseconds, with `NULL_TIMESTAMP` for null."""

    name: str
    time: int
    created_at: int
    updated_at: int
    deleted_at: int
    scope_from: int
    scope_to: int
    scoped_by_update: bool
    leaves_deleted: bool
    deleted_by_event: bool
    is_overtaken: bool


def evaluate_step(
    step: Step, row_state: dict[str, Step]
) -> tuple[str, tuple[str, ...]]:
    """Return the step's outcome and the parts of the row that it overwrites.

    `row_state` maps each part to the step that last set it. It is empty until the key has a row.
    """
    if not row_state:
        if step.name == "absent":
            return "none", ()
        if step.name == "stored":
            return "stored", PARTS
        return "tombstone" if step.name == "delete" else "insert", (CONTENT, DELETION)

    content_step = row_state[CONTENT]
    deletion_step = row_state[DELETION]
    is_deleted = deletion_step.leaves_deleted
    is_current = step.time >= content_step.time
    is_before_delete = is_deleted and step.time <= deletion_step.deleted_at

    if step.name == "absent":
        scope_date = (
            content_step.updated_at
            if step.scoped_by_update
            else content_step.created_at
        )
        is_in_scope = not is_deleted and step.scope_from <= scope_date < step.scope_to
        return ("delete", (DELETION,)) if is_in_scope else ("none", ())

    if step.name == "offer":
        if is_before_delete and deletion_step.deleted_by_event:
            return "stale", ()
        if is_deleted and not step.is_overtaken:
            return "reactivate", PARTS if is_current else (DELETION, REACTIVATION)
        return ("update", (CONTENT,)) if is_current else ("stale", ())

    if step.name == "delete" and is_deleted:
        return "none", ()
    if is_before_delete or not is_current:
        return "stale", ()
    if step.name == "delete":
        return "delete", (DELETION,)
    return "reactivate" if is_deleted else "update", (CONTENT, DELETION)


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the steps in order, replacing each step's parts with the row's state after that step.

    Reads `facts`, a `Step` struct, and `starts_run`. Appends `old_deletion`, `outcome` and `is_source_deleted`.
    """
    row_state: dict[str, Step] = {}
    previous_parts: dict[str, pa.Array] = {}
    for batch in batches:
        # Index of each part's current value: 0 is carried over from the previous batch, and this batch starts at 1.
        part_indices: dict[str, int | None] = dict.fromkeys(PARTS, 0)
        step_results = []
        steps = map(Step, *(column.to_pylist() for column in batch["facts"].flatten()))
        for index, (step, starts_run) in enumerate(
            zip(steps, batch["starts_run"].to_pylist()), start=1
        ):
            if starts_run:
                row_state, part_indices = {}, dict.fromkeys(PARTS)
            old_deletion_index = part_indices[DELETION]
            outcome, updated_parts = evaluate_step(step, row_state)
            for part in updated_parts:
                row_state[part], part_indices[part] = step, index
            step_results.append(
                (
                    *part_indices.values(),
                    old_deletion_index,
                    outcome,
                    bool(row_state) and row_state[DELETION].leaves_deleted,
                )
            )

        *indices_per_column, outcomes, deleted_flags = zip(*step_results)
        columns = dict(zip(batch.schema.names, batch.columns))
        for name, part, indices in zip(
            (*PARTS, "old_deletion"), (*PARTS, DELETION), indices_per_column
        ):
            part_values = pa.concat_arrays(
                [previous_parts.get(part, batch[part][:1]), batch[part]]
            )
            columns[name] = part_values.take(pa.array(indices, pa.int32()))
        previous_parts = {part: columns[part][-1:] for part in PARTS}
        del columns["facts"]
        yield pa.record_batch(
            {**columns, "outcome": outcomes, "is_source_deleted": deleted_flags}
        )
