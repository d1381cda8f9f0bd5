"""Follow running races as a stream.

Each micro-batch of landed documents is reduced to narrow rows (document status, car positions,
positions by lap), plus the few key documents the table merges need when a per-batch hook is given.
They are merged into the stored state of the races that the batch touches (``paddock.streaming.state``),
and the outputs of these races alone are then computed from it with the batch operators of
``paddock.operators.live``. Outputs are stored like the state, so a late document replaces only its own
race, and the final tables equal the batch result over all documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import live
from paddock.sources.feeds import read_landed, stream_feeds
from paddock.streaming import state as stored

STATE_SCHEMAS = {
    "status": (
        "series_id BIGINT, race_id BIGINT, captured_at TIMESTAMP, landed_at TIMESTAMP, lap_number INT, "
        "flag_state INT, stage_end INT, laps_in_race INT"),
    "cars": (
        "series_id BIGINT, race_id BIGINT, feed_type INT, captured_at TIMESTAMP, landed_at TIMESTAMP, "
        "lap_number INT, driver_id BIGINT, running_position INT, starting_position INT, laps_led INT"),
    # The latest position of each driver on each lap, and the grid as lap NULL.
    "laps": "race_id BIGINT, driver_id BIGINT, captured_at TIMESTAMP, landed_at TIMESTAMP, lap INT, position INT",
    # Whole documents, but only those the table merges pick (see ``live.key_docs``).
    "docs": schemas.ddl("race_feeds"),
}

OUTPUT_SCHEMAS = {
    "lap_changes": "race_id BIGINT, captured_at TIMESTAMP, lap_number INT, flag_state INT",
    "stage_transitions": "race_id BIGINT, captured_at TIMESTAMP, previous_end INT, new_end INT",
    "stage_ends": "race_id BIGINT, stage_end_lap INT, is_finish BOOLEAN, ended_at TIMESTAMP, "
                  "ended_landed_at TIMESTAMP, lap_number INT, flag_state INT",
    "settled": "race_id BIGINT, stage_end_lap INT, is_finish BOOLEAN, settled_at TIMESTAMP, "
               "settled_landed_at TIMESTAMP",
    "stage_corrections": "race_id BIGINT, stage INT, driver_id BIGINT, live_position INT, official_position INT, "
                         "position INT, source STRING, corrected BOOLEAN",
    "stage_rejects": "race_id BIGINT, stage_end_lap INT, stage INT, settled_at TIMESTAMP, reason STRING",
    "lap_history": "race_id BIGINT, driver_id BIGINT, lap INT, position INT",
}


# The state each output is computed from.
NEEDS = {"lap_changes": {"status"}, "stage_transitions": {"status"}, "stage_ends": {"status"},
         "settled": {"status"}, "stage_corrections": {"status", "cars"}, "stage_rejects": {"status", "cars"}, "lap_history": {"laps"}}
# Outputs as large as the state. Most of their rows are read from it and written by the same task.
IN_PLACE = {"lap_history"}


def _outputs(status: DataFrame, cars: DataFrame, laps: DataFrame, calendar: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    ends = live.stage_ends(status) if status is not None else None
    settled = live.settled_snapshots(status, ends) if status is not None else None
    return {
        "lap_changes": lambda: live.lap_changes(status),
        "stage_transitions": lambda: live.stage_transitions(status),
        "stage_ends": lambda: ends,
        "settled": lambda: settled,
        "stage_corrections": lambda: live.stage_corrections(live.stage_results(settled, cars, calendar)[0], cars),
        "stage_rejects": lambda: live.stage_results(settled, cars, calendar)[1],
        "lap_history": lambda: live.lap_positions(laps),
    }


def read_output(spark: SparkSession, out_root: str, name: str, schema: str | None = None) -> DataFrame:
    """A table that :func:`follow_races` keeps (empty when nothing was produced); ``schema`` is that of a hook's table."""
    return stored.current(spark, f"{out_root}/_state", name, schema or OUTPUT_SCHEMAS[name])


def follow_races(spark: SparkSession, feeds_path: str, out_root: str, outputs: tuple[str, ...] = tuple(OUTPUT_SCHEMAS),
                 max_files: int | None = None, on_batch: Callable | None = None,
                 available_now: bool = True, keep_docs: bool = True, calendar: DataFrame | None = None):
    """Run the live-race stream from ``feeds_path`` into ``out_root``.

    ``outputs`` names the tables to maintain; a batch rewrites the races it touched. Those of stages
    number them by the stage lengths of ``calendar``.
    ``on_batch(status, cars, docs, touched, epoch)`` runs after them, for work such as seeding entrants,
    storing settled stages and rescoring; it gets all that is known of the touched races, and ``docs`` holds
    their key documents (None without ``keep_docs``). It may return tables by name, whose rows replace those stored of
    the touched races; :func:`read_output` reads them. With ``available_now`` the stream processes what has
    landed and stops; otherwise the running query is returned. A document without race_id belongs to no race.
    """
    if calendar is None and {"stage_corrections", "stage_rejects"} & set(outputs):
        raise ValueError("stages are numbered by the calendar's stage lengths")
    needed = set().union(*[NEEDS[name] for name in outputs])
    if on_batch is not None:
        needed |= {"status", "cars", "docs"} if keep_docs else {"status", "cars"}
    stored.start(spark, f"{out_root}/_state")
    made: set[str] = set()

    def process(batch: DataFrame, epoch: int) -> None:
        # The stream tells which files have landed. They are read several times, but each time only the columns needed.
        files = [r[0] for r in batch.select("file").distinct().collect()]
        races = [r[0] for r in batch.where("race_id IS NOT NULL").select("race_id").distinct().collect()]
        docs = read_landed(spark, files) if files else spark.createDataFrame([], STATE_SCHEMAS["docs"])
        state = stored.RaceState(spark, f"{out_root}/_state", epoch, races, STATE_SCHEMAS, made)
        known = {}
        if "status" in needed:
            known["status"] = state.merge("status", live.status_rows(docs), DataFrame.distinct)
        if "laps" in needed:
            known["laps"] = state.merge("laps", live.lap_parts(live.car_rows(docs)), live.merge_lap_parts)
        if "docs" in needed:
            known["docs"] = state.merge("docs", live.key_docs(docs), live.key_docs)
        if "cars" in needed:
            known["cars"] = state.append("cars", live.car_rows(docs))
        built = _outputs(*[known.get(name) for name in ("status", "cars", "laps")], calendar)
        for name in outputs:
            state.replace(name, built[name](), by_race=name not in IN_PLACE)
        if on_batch is not None:
            kept = on_batch(known["status"], known["cars"], known.get("docs"), state.touched, epoch)
            for name, rows in (kept or {}).items():
                state.replace(name, rows)
        state.commit()

    landed = stream_feeds(spark, feeds_path, max_files).select(F.col("_metadata.file_path").alias("file"), "race_id")
    writer = (landed.writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{out_root}/_checkpoint"))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()
