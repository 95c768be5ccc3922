"""The ordered multi-run merge computed as a fixpoint of whole-table batch passes.

A run's effect on later runs goes only through marks: which pages a run admits depends on the
newest stored date of each of its (title, location) pairs in the table the earlier runs left,
and that table is fully determined by which pages the earlier runs admitted. Admission of run k
depends on admissions of runs before k only, so the ordered result is the unique set A with

    A[k] = pages of run k admitted under the marks left by A[0..k-1]   for every run k.

It is reached by iteration from any start: each pass computes, for every run at once, its
as-of marks from the previous pass's admissions (a running maximum per pair over batch order)
and admits again. Pass i is exact for the first i runs at least, and the iteration stops when a
pass changes nothing, which on landed search pages takes a few passes because a run mostly
moves the marks of its own searches. Every pass is a parallel batch job over all runs, and the
admitted page set of each pass is written to the work folder, so a restart resumes from the
last pass. Given the exact admissions, the postings table is assembled in one batch: inserted
rows take their payload from their first admitting run, and provenance arrays grow in
(run order, request order) of first appearance.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.operators import ingest as I
from jobsift.schemas import HIT_PAYLOAD, JOBS_COLUMNS
from jobsift.sources.snapshots import attempt_path, committed_versions, folder_bytes, is_complete, write_once, write_table

log = logging.getLogger(__name__)

STATE_COLUMNS = ["jobkey", "search_title", "search_location", "posted_at"]
PAIR = ["search_title", "search_location"]
PAYLOAD = ["jobtitle", "company", "formatted_location", "url", "latitude", "longitude", "snippet", "sponsored", "expired"]

# Provenance changes up to this size on disk are sent to every task, so that page bodies stay where they are.
MAX_BROADCAST_BYTES = 32 << 20


@dataclass
class OrderedMerge:
    """Staged inputs of one ordered merge (see ``stage``) and its passes.

    ``known`` gives the state (STATE_COLUMNS) of those of some posting keys that are stored, ``marks`` the
    newest stored date of some searches' (title, location) pairs. A merge that has settled is read again
    without them and without its order.
    """

    spark: SparkSession
    work_dir: str
    order: list[int] = field(default_factory=list)
    known: Callable[[DataFrame], DataFrame] | None = None
    marks: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self):
        self._schemas: dict[str, object] = {}

    def _read(self, name: str) -> DataFrame:
        path = committed_versions(self.spark, f"{self.work_dir}/{name}")[0]
        if name not in self._schemas:
            self._schemas[name] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schemas[name]).parquet(path)

    def stage(self, responses: DataFrame) -> None:
        """Write, once, everything the passes read: pages, quarantine, prefixes, hits, stored state."""
        spark, wd = self.spark, self.work_dir
        rows = [(i, r) for i, r in enumerate(self.order)]
        write_once(spark, f"{wd}/seq", lambda: spark.createDataFrame(rows, "seq int, run_id bigint").coalesce(1))
        write_once(spark, f"{wd}/pages", lambda: I.distinct_pages(responses))
        pages = self._read("pages")
        write_once(spark, f"{wd}/quarantine", lambda: I.search_problems(I.page_facts(pages)))
        ok_pages = pages.join(self._read("quarantine").select(*I.SEARCH_KEY), I.SEARCH_KEY, "left_anti")
        seqs = self._read("seq")
        # Pages of skipped searches are admitted like others, for the record; their hits are left out below.
        write_once(spark, f"{wd}/prefixes", lambda: I.admission_prefixes(I.page_facts(pages)).join(seqs, "run_id"))
        hit_rows = (
            I.with_posted_at(I.hits(ok_pages))
            .where(F.col("jobkey").isNotNull())
            .drop("total_results", "date")
            .join(seqs, "run_id")
        )
        write_once(spark, f"{wd}/hits", lambda: hit_rows)
        keys = self._read("hits").select("jobkey").distinct()
        write_once(spark, f"{wd}/touchable", lambda: self.known(keys).select(*STATE_COLUMNS))
        write_once(spark, f"{wd}/base_marks", lambda: self.marks(pages))

    # -- one pass -------------------------------------------------------------------------

    def admitted_hits(self, admitted_pages: DataFrame) -> DataFrame:
        return self._read("hits").join(admitted_pages, I.PAGE_KEY)

    def pair_entries(self, admitted: DataFrame) -> DataFrame:
        """(search_title, search_location, seq, mark): dates that enter a pair after batch ``seq``.

        A posting enters pair (T, L) at the later of the batches where it first holds T and
        first holds L (stored values count as batch -1); it brings its posted_at, which for a
        new posting is the date of its winning hit in its first admitting run.
        """
        stored = self._read("touchable")
        first_title = admitted.groupBy("jobkey", "search_title").agg(F.min("seq").alias("seq"))
        first_location = admitted.groupBy("jobkey", "search_location").agg(F.min("seq").alias("seq"))
        titles = first_title.unionByName(
            stored.select("jobkey", F.explode(F.array_distinct("search_title")).alias("search_title"), F.lit(-1).alias("seq"))
        ).groupBy("jobkey", "search_title").agg(F.min("seq").alias("t_seq"))
        locations = first_location.unionByName(
            stored.select("jobkey", F.explode(F.array_distinct("search_location")).alias("search_location"), F.lit(-1).alias("seq"))
        ).groupBy("jobkey", "search_location").agg(F.min("seq").alias("l_seq"))
        first_date = admitted.groupBy("jobkey").agg(
            F.max_by("posted_at", F.struct(-F.col("seq"), -F.col("request_ord"), F.col("result_start"), F.col("pos"))).alias("_new_date")
        )
        dates = first_date.join(stored.select("jobkey", F.col("posted_at").alias("_stored_date"), F.lit(True).alias("_stored")), "jobkey", "left").select(
            "jobkey", F.when(F.col("_stored"), F.col("_stored_date")).otherwise(F.col("_new_date")).alias("posted_at")
        )
        return (
            titles.where(F.col("search_title").isNotNull())
            .join(locations.where(F.col("search_location").isNotNull()), "jobkey")
            .withColumn("seq", F.greatest("t_seq", "l_seq"))
            .where(F.col("seq") >= 0)
            .join(dates, "jobkey")
            .groupBy(*PAIR, "seq")
            .agg(F.max("posted_at").alias("mark"))
        )

    def as_of_marks(self, admitted: DataFrame) -> DataFrame:
        """(run_id, search_title, search_location, mark) each run sees, given ``admitted`` hits.

        Per pair, a window in batch order takes the running maximum of the stored mark and the
        dates entering the pair, up to but excluding each run's own batch.
        """
        asks = (
            self._read("prefixes")
            .select("run_id", "seq", *PAIR)
            .distinct()
            .select(*PAIR, "seq", "run_id", F.lit(None).cast("timestamp").alias("mark"), F.lit(0).alias("_kind"))
        )
        no_run = F.lit(None).cast("bigint").alias("run_id")
        facts = self._read("base_marks").select(*PAIR, F.lit(-1).alias("seq"), no_run, "mark", F.lit(1).alias("_kind"))
        facts = facts.unionByName(
            self.pair_entries(admitted).select(*PAIR, "seq", no_run, "mark", F.lit(1).alias("_kind"))
        )
        upto = Window.partitionBy(*PAIR).orderBy("seq", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            asks.unionByName(facts)
            .withColumn("_seen", F.max("mark").over(upto))
            .where(F.col("_kind") == 0)
            .select("run_id", *PAIR, F.col("_seen").alias("mark"))
        )

    def admit(self, marks: DataFrame, by_run: bool) -> DataFrame:
        """Admitted page keys under ``marks`` (per run and pair when ``by_run``, else per pair)."""
        keys = ["run_id", *PAIR] if by_run else PAIR
        return (
            self._read("prefixes")
            .join(marks, keys, "left")
            .where(I.admitted_under())
            .select(*I.PAGE_KEY)
        )

    def passes(self) -> DataFrame:
        """Iterate to the fixpoint; returns the exact admitted page keys (also written).

        The first pass admits every run under the stored marks.
        """
        spark, root = self.spark, f"{self.work_dir}/passes"
        done = committed_versions(spark, root)
        if done:
            i = max(done)
            current = spark.read.parquet(done[i])
            if is_complete(spark, f"{root}/fixpoint-{i:06d}"):
                return current
        else:
            i = 0
            current = self.admit(self._read("base_marks"), by_run=False)
            path = attempt_path(root, 0)
            write_table(current, path)
            current = spark.read.parquet(path)
        # Pass i is exact for the first i runs, so len(order) + 1 passes always settle.
        limit = len(self.order) + 1
        while i <= limit:
            nxt = self.admit(self.as_of_marks(self.admitted_hits(current)), by_run=True)
            path = attempt_path(root, i + 1)
            write_table(nxt, path)
            nxt = spark.read.parquet(path)
            changed = (
                current.withColumn("_a", F.lit(True))
                .join(nxt.withColumn("_b", F.lit(True)), I.PAGE_KEY, "full")
                .where(F.col("_a").isNull() | F.col("_b").isNull())
                .limit(1)
                .count()
            )
            i += 1
            log.info("ordered merge pass %d: %s", i, "changed" if changed else "stable")
            current = nxt
            if not changed:
                write_table(spark.createDataFrame([(i,)], "passes int"), f"{root}/fixpoint-{i:06d}")
                return current
        raise RuntimeError(f"ordered merge did not settle within {limit} passes")

    # -- the result ---------------------------------------------------------------------

    def touched(self, admitted: DataFrame) -> DataFrame:
        """Per jobkey with admitted hits: first run, winning payload there, and its stored state, if any."""
        order = F.struct(-F.col("seq"), -F.col("request_ord"), F.col("result_start"), F.col("pos"))
        payload = F.struct("run_id", "request_ord", "posted_at", *HIT_PAYLOAD)
        per_key = admitted.groupBy("jobkey").agg(
            F.min("seq").alias("first_seq"),
            F.max_by(payload, order).alias("_w"),
        )
        stored = self._read("touchable").select("jobkey", F.struct(*STATE_COLUMNS[1:]).alias("_s"))
        return per_key.join(stored, "jobkey", "left").withColumn("stored", F.col("_s").isNotNull())

    def changes(self, admitted_pages: DataFrame) -> DataFrame:
        """The postings with admitted hits after all runs, without page bodies.

        A ``stored`` one has new provenance and no payload, as its other columns stay as they are.
        """
        admitted = self.admitted_hits(admitted_pages)
        t = self.touched(admitted).join(I.first_seen(admitted, ["jobkey"], ["seq", "request_ord"]), "jobkey")
        return t.select(
            "jobkey",
            "stored",
            F.when(F.col("stored"), F.col("_s.posted_at")).otherwise(F.col("_w.posted_at")).alias("posted_at"),
            *[F.when(~F.col("stored"), F.col(f"_w.{c}")).alias(c) for c in PAYLOAD],
            *[
                F.when(F.col("stored"), I.extend(f"_s.{c}", new)).otherwise(F.col(new)).alias(c)
                for c, new in zip(PAIR, ["new_titles", "new_locations"], strict=True)
            ],
        )

    def entered_marks(self, admitted_pages: DataFrame) -> DataFrame:
        """The newest date that entered each (search_title, search_location) pair in this merge."""
        return self.pair_entries(self.admitted_hits(admitted_pages)).groupBy(*PAIR).agg(F.max("mark").alias("mark"))

    def run_counts(self, admitted_pages: DataFrame) -> DataFrame:
        """Per run: new postings (first admitted there, not stored) and known postings (the others)."""
        admitted = self.admitted_hits(admitted_pages)
        t = self.touched(admitted).select("jobkey", "first_seq", "stored")
        per_run = admitted.select("run_id", "seq", "jobkey").distinct().join(t, "jobkey")
        is_new = ~F.col("stored") & (F.col("first_seq") == F.col("seq"))
        return per_run.groupBy("run_id").agg(
            F.count(F.when(is_new, 1)).alias("new_postings"), F.count(F.when(~is_new, 1)).alias("known_postings")
        )


def with_changes(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """The postings table after the ``changes`` of one or more merges; ``changes`` must be read from files."""
    grown = changes.where("stored").select("jobkey", F.struct(*PAIR).alias("_grown"))
    if folder_bytes(jobs.sparkSession, changes.inputFiles()) <= MAX_BROADCAST_BYTES:
        grown = F.broadcast(grown)
    base = jobs.select(*JOBS_COLUMNS).join(grown, "jobkey", "left")
    has_grown = F.col("_grown").isNotNull()
    base = base.select(
        *[F.when(has_grown, F.col(f"_grown.{c}")).otherwise(F.col(c)).alias(c) if c in PAIR else F.col(c) for c in JOBS_COLUMNS]
    )
    return base.unionByName(new_rows(changes))


def new_rows(changes: DataFrame) -> DataFrame:
    """The postings that merges added, as they enter the table: not finished, without a page or a label."""
    made = {
        "finished_processing": F.lit(False),
        "html_posting": F.lit(None).cast("string"),
        "degree_classification": F.lit(None).cast("string"),
    }
    return changes.where(~F.col("stored")).select(*[made.get(c, F.col(c)).alias(c) for c in JOBS_COLUMNS])
