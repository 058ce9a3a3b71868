"""Run streaming queries with checkpoints so they can be stopped and resumed."""

from contextlib import ExitStack

from pyspark.sql.streaming import DataStreamWriter

from staywise.sources import files

BYTES_PER_BATCH = 64 * 2**30
POLL_SECONDS = 1


def run(
    output: str,
    name: str,
    writer: DataStreamWriter,
    every: str | None,
    feeder: DataStreamWriter | None = None,
) -> None:
    """Run a streaming query, resuming from its checkpoint in ``output/_progress/name``.

    Without ``every``, the query processes all available data and terminates. With a trigger interval such as
    '1 minute', it runs until stopped. ``feeder`` is an upstream query that writes this query's input. It runs
    first or, with ``every``, concurrently, in which case both terminate when either stops or fails.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writers = {f"{name}_feeder": feeder, name: writer} if feeder else {name: writer}
    with ExitStack() as stack:
        queries = []
        for checkpoint_name, stream_writer in writers.items():
            query = stream_writer.trigger(**trigger).start(
                checkpointLocation=files.join(output, "_progress", checkpoint_name)
            )
            stack.callback(query.stop)
            queries.append(query)
            if not every:
                query.awaitTermination()
        while not any(query.awaitTermination(POLL_SECONDS) for query in queries):
            pass
