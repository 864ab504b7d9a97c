"""Executor-side state handling that buffers out-of-order archives for ingestion in plan order."""

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = "due bigint, turn bigint, positions array<bigint>, tickets array<string>"
EVENT_SCHEMA = (
    "ticket string, event string, turn bigint, released_by bigint, due bigint"
)


def take_turns(
    first_position: int,
    patience_ms: int | None,
    landed: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Release one plan's archives in order, emitting an event when each is buffered or released.

    The ``due`` field is the next expected position.
    """
    next_position, sequence_number, *buffer_arrays = (
        state.get if state.exists else (first_position, 0, [], [])
    )
    pending, events = list(zip(*buffer_arrays)), []

    def release_ready(event_type: str, released_by: int | None) -> None:
        nonlocal next_position, sequence_number
        while pending and pending[0][0] <= next_position:
            position, ticket = heappop(pending)
            next_position, sequence_number = (
                max(next_position, position + 1),
                sequence_number + 1,
            )
            events.append(
                (ticket, event_type, sequence_number, released_by, next_position)
            )

    if state.hasTimedOut:
        next_position = pending[0][0]
        release_ready("timed_out", None)
    else:
        sorted_archives = pd.concat(landed).sort_values(
            ["arrival", "position", "archive_id"]
        )
        for archive in sorted_archives.itertuples():
            heappush(pending, (archive.position, archive.ticket))
            if archive.position > next_position:
                events.append((archive.ticket, "held", None, None, next_position))
            release_ready("released", archive.archive_id)

    state.update(
        (
            next_position,
            sequence_number,
            [entry[0] for entry in pending],
            [entry[1] for entry in pending],
        )
    )
    if pending and patience_ms:
        state.setTimeoutDuration(patience_ms)
    column_names = [field.split()[0] for field in EVENT_SCHEMA.split(",")]
    yield pd.DataFrame(events, columns=column_names, dtype=object)
