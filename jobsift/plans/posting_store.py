"""A postings table kept as a stored table and the changes that merged runs made to it.

Every merge applies some runs, in order, on top of those applied before, and writes only the postings it
touched. The newest date of every (title, location) pair they entered follows when it is asked for, by a later
merge or by a user. A ledger lists the
merges that make up the current table, with their runs. When runs are merged again, the merges that still
stand at the start of the order are kept, and only the runs after them are read and merged. A run whose pages
changed, or that now belongs earlier, thus takes the later runs with it; a run at the end is merged alone.

Page bodies belong to stored postings and never change in a merge. They are read once, when the whole table
is written, and are not part of anything that the merges read, join or keep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import ingest as I
from jobsift.plans.ordered_merge import PAIR, STATE_COLUMNS, OrderedMerge, with_changes
from jobsift.sources.snapshots import attempt_path, committed_versions, write_once, write_table
from jobsift.sources.tables import read_jobs_at

LEDGER = "place int, merge string, run_id long, ordered_at long, pages long"


class LandedRun(NamedTuple):
    """A run in the order of its merge. Other ``pages`` or another time make it a changed run."""

    run_id: int
    ordered_at: int | None
    pages: int


class PostingStore:
    """The postings of ``jobs`` and all that was merged into them, kept under ``folder``."""

    def __init__(self, spark: SparkSession, jobs: DataFrame, folder: str):
        self.spark, self.jobs, self.folder = spark, jobs, folder

    def merges(self) -> list[tuple[str, list[LandedRun]]]:
        """The folders and runs of the merges that make up the current table, in order."""
        versions = committed_versions(self.spark, f"{self.folder}/ledger")
        if not versions:
            return []
        rows = self.spark.read.schema(LEDGER).parquet(versions[max(versions)]).orderBy("place").collect()
        merges: dict[str, list[LandedRun]] = {}
        for row in rows:
            merges.setdefault(row.merge, []).append(LandedRun(row.run_id, row.ordered_at, row.pages))
        return list(merges.items())

    def merge(self, runs: list[LandedRun], pages_of: Callable[[list[int]], DataFrame]) -> None:
        """Make the current table the stored one with ``runs`` applied in their order.

        ``pages_of`` gives the landed pages of some runs. After a stop, the same call goes on where it was.
        """
        before, kept, done = self.merges(), [], 0
        for folder, applied in before:
            if runs[done : done + len(applied)] != applied:
                break
            kept.append((folder, applied))
            done += len(applied)
        todo = runs[done:]
        if todo:
            name = hashlib.sha256(repr((kept[-1:], todo)).encode()).hexdigest()[:16]
            folder, run_ids = f"merges/{name}", [run.run_id for run in todo]
            self._apply(folder, run_ids, pages_of(run_ids), [folder for folder, _ in kept])
            kept.append((folder, todo))
        if kept != before:
            rows = [(folder, *run) for folder, applied in kept for run in applied]
            ledger = self.spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], LEDGER).coalesce(1)
            versions = committed_versions(self.spark, f"{self.folder}/ledger")
            write_table(ledger, attempt_path(f"{self.folder}/ledger", max(versions, default=-1) + 1))

    def _apply(self, folder: str, run_ids: list[int], pages: DataFrame, earlier: list[str]) -> None:
        def marks(searches: DataFrame) -> DataFrame:
            if not earlier:
                return I.marks(self.jobs.select(*STATE_COLUMNS), searches)
            return self._marks(earlier).join(searches.select(*PAIR).distinct(), PAIR, "left_semi")

        merge = OrderedMerge(self.spark, f"{self.folder}/{folder}", run_ids, lambda keys: self._known(keys, earlier), marks)
        merge.stage(pages)
        admitted = merge.passes()
        write_once(self.spark, f"{self.folder}/{folder}/changes", lambda: merge.changes(admitted))

    def _parts(self, name: str, folders: list[str]) -> list[DataFrame]:
        """The tables ``name`` of some merges, with the merge's ``place``."""
        paths = [committed_versions(self.spark, f"{self.folder}/{folder}/{name}")[0] for folder in folders]
        return [self.spark.read.parquet(path).withColumn("place", F.lit(place)) for place, path in enumerate(paths)]

    def _known(self, keys: DataFrame, folders: list[str]) -> DataFrame:
        """Provenance and date of the postings among ``keys`` after some merges."""
        stored = self.jobs.select(*STATE_COLUMNS, F.lit(-1).alias("place"))
        parts = [stored, *[part.select(*STATE_COLUMNS, "place") for part in self._parts("changes", folders)]]
        rows = reduce(DataFrame.unionByName, [part.join(keys, "jobkey", "left_semi") for part in parts])
        state = F.struct(*[column for column in STATE_COLUMNS if column != "jobkey"])
        return rows.groupBy("jobkey").agg(F.max_by(state, "place").alias("state")).select("jobkey", "state.*")

    def _marks(self, folders: list[str]) -> DataFrame:
        """The newest date of every pair after some merges, from those each one entered."""
        stored = write_once(self.spark, f"{self.folder}/stored_marks", lambda: I.marks(self.jobs.select(*STATE_COLUMNS)))
        for folder in folders:
            merge = OrderedMerge(self.spark, f"{self.folder}/{folder}")
            write_once(self.spark, f"{merge.work_dir}/marks", lambda merge=merge: merge.entered_marks(merge.passes()))
        parts = [part.select(*PAIR, "mark") for part in self._parts("marks", folders)]
        marks = reduce(DataFrame.unionByName, parts, self.spark.read.parquet(stored))
        return marks.groupBy(*PAIR).agg(F.max("mark").alias("mark"))

    def marks(self) -> DataFrame:
        """The newest date of every (search_title, search_location) pair of the current table."""
        return self._marks([folder for folder, _ in self.merges()])

    def changes(self) -> DataFrame:
        """Every posting that the merges touched, as it is now; ``stored`` tells those that were in the stored table."""
        folders = [folder for folder, _ in self.merges()]
        if not folders:
            return self.jobs.limit(0).drop("html_posting").withColumn("stored", F.lit(True))
        rows = reduce(DataFrame.unionByName, self._parts("changes", folders))
        if len(folders) == 1:
            return rows.drop("place")
        grown = ["search_title", "search_location"]
        given = [column for column in rows.columns if column not in ("jobkey", "stored", "place", *grown)]
        # Later merges find the posting stored, so its other columns are those of the first one.
        merged = rows.groupBy("jobkey").agg(
            F.max_by(F.struct(*grown), "place").alias("grown"), F.min_by(F.struct("stored", *given), "place").alias("given")
        )
        return merged.select("jobkey", "given.*", "grown.*")

    def skipped_searches(self) -> DataFrame | None:
        """The searches that were left out, with the reason; null before the first merge."""
        parts = self._parts("quarantine", [folder for folder, _ in self.merges()])
        return reduce(DataFrame.unionByName, parts).drop("place") if parts else None

    def table(self) -> DataFrame:
        """The current postings table, written whole to a new folder once for each version."""
        version = max(committed_versions(self.spark, f"{self.folder}/ledger"), default=-1) + 1

        def whole() -> DataFrame:
            changes = self.changes()
            if len(self.merges()) != 1:
                path = write_once(self.spark, f"{self.folder}/changes/{version:06d}", lambda: changes)
                changes = self.spark.read.parquet(path)
            return with_changes(self.jobs, changes)

        return read_jobs_at(self.spark, write_once(self.spark, f"{self.folder}/jobs/{version:06d}", whole))
