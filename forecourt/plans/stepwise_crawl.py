"""Resumable full crawl that checkpoints within each phase to limit reprocessing after a restart.

Each phase first commits its plan: the searches or links of every run, numbered in processing
order. The plan includes the output of each step, so the landed pages are parsed only once.
The phase then commits its checkpoints sequentially, each covering all runs. A checkpoint appends
its rows and its state delta to the files shared with the other crawl jobs, and one row per run
to the ``crawl_checkpoint_log`` table.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.concurrency import run_concurrently
from forecourt.functions.times import timestamp
from forecourt.operators import crawl, detail_pages
from forecourt.operators.joins import LookupTable
from forecourt.operators.merge import conform_to_schema
from forecourt.operators.ranking import with_row_number
from forecourt.settings import JOB_TIME
from forecourt.sources import crawl_state
from forecourt.sources.crawl_state import (
    CHECKPOINT_LOG,
    CHECKPOINTS,
    LINK_COLUMNS,
    LINK_LIST,
)
from forecourt.sources.schemas import TABLES
from forecourt.sources.scratch import checkpoint
from forecourt.sources.warehouse import Transaction, Warehouse


def crawl_with_checkpoints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    searches_per_checkpoint: int = 10,
    links_per_checkpoint: int = 50,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Run both crawl phases, checkpointing each run at the given search and link intervals.

    Each checkpoint is committed as soon as it is reached. An output directory holds one crawl:
    a rerun resumes from the last committed checkpoint, and ``crawl_progress`` reports progress.
    Returns one row per checkpoint, with running totals for its run and phase.
    """
    if min(searches_per_checkpoint, links_per_checkpoint) < 1:
        raise ValueError("the intervals must be at least 1")
    warehouse = Warehouse(spark, data_dir, output_dir)
    phases = _CrawlPhases(warehouse, now)
    phases.run(
        "links", searches_per_checkpoint, phases.plan_searches, phases.save_searches
    )
    phases.run("details", links_per_checkpoint, phases.plan_links, phases.save_links)
    return crawl.with_checkpoint_totals(warehouse.read(CHECKPOINT_LOG)).drop("saved_at")


@dataclass(frozen=True)
class _CrawlPhases:
    """Plans each crawl phase and commits it one checkpoint at a time.

    The ``plan_*`` methods return one row per step, with its ``step`` number, an ``adds_state``
    flag and the run's totals. The ``save_*`` methods write one checkpoint's steps and return
    them with a ``rows_saved`` count per step.
    """

    warehouse: Warehouse
    started_at: datetime
    started: float = field(default_factory=time.monotonic)

    @property
    def now(self) -> datetime:
        return self.started_at + timedelta(seconds=time.monotonic() - self.started)

    def run(
        self,
        phase: str,
        interval: int,
        plan_fn: Callable[[Transaction], DataFrame],
        save_fn: Callable[[Transaction, DataFrame], DataFrame],
    ) -> None:
        warehouse = self.warehouse
        plan_table = f"crawl_{phase}_plan"
        if not warehouse.location(plan_table):
            with warehouse.transaction(f"plan_crawl_{phase}") as txn:
                checkpoint_no = F.expr(f"int((step - 1) div {interval} + 1)")
                steps_df = plan_fn(txn).withColumn("checkpoint_no", checkpoint_no)
                # Sort so that Parquet statistics enable data skipping when reading one checkpoint.
                txn.replace(plan_table, steps_df.sortWithinPartitions("checkpoint_no"))
        steps_df = warehouse.spark.read.parquet(warehouse.location(plan_table))
        log_df = warehouse.read(CHECKPOINT_LOG).where(F.col("phase") == phase)
        last_committed, last_planned = (
            df.agg(F.max("checkpoint_no")).first()[0] or 0 for df in (log_df, steps_df)
        )
        for checkpoint_no in range(last_committed + 1, last_planned + 1):
            batch_df = steps_df.where(F.col("checkpoint_no") == checkpoint_no)
            with warehouse.transaction("crawl_with_checkpoints") as txn:
                txn.append(
                    CHECKPOINT_LOG, self._log_rows(save_fn(txn, batch_df), phase)
                )
                txn.record(phase=phase, checkpoint_no=checkpoint_no, of=last_planned)

    def plan_searches(self, txn: Transaction) -> DataFrame:
        state_df = checkpoint(crawl_state.read_checkpoint(self.warehouse, "links"))
        completed_df = crawl.explode_checkpoint_list(
            state_df, "completed_combos", "combo_no"
        )
        seen_uris_df = crawl.explode_checkpoint_list(state_df, "seen_uris", "uri")
        state_lists = {"completed_combos": completed_df, "seen_uris": seen_uris_df}
        crawl_state.write_checkpoint(
            state_lists, txn.new_folder(CHECKPOINTS["links"]), self.now
        )
        existing_links_df = crawl_state.read_links(self.warehouse)
        crawl_state.write_links(
            existing_links_df, ["row_no"], txn.new_folder(LINK_LIST)
        )

        visited_df = checkpoint(
            crawl.get_visited_pages(self.warehouse.read("search_pages"), completed_df)
        )
        # A search has a bounded number of pages, so its links fit in one row.
        link_struct = F.struct("page_no", "link_no", *LINK_COLUMNS)
        links_by_search = crawl.get_unseen_links(visited_df, seen_uris_df).groupBy(
            *crawl.COMBO_KEY
        )
        searches_df = (
            visited_df.groupBy(*crawl.COMBO_KEY)
            .agg(F.max("is_last").alias("adds_state"))
            .join(
                links_by_search.agg(F.collect_list(link_struct).alias("links")),
                crawl.COMBO_KEY,
                "left",
            )
        )
        return _with_step_numbers(checkpoint(searches_df), ["combo_no"], completed_df)

    def save_searches(self, txn: Transaction, searches_df: DataFrame) -> DataFrame:
        links_df = searches_df.select(*crawl.COMBO_KEY, F.inline("links"))
        state_lists = {
            "completed_combos": searches_df.where("adds_state").select(
                *crawl.COMBO_KEY
            ),
            "seen_uris": links_df.select("run_id", "uri"),
        }
        links_dir = txn.new_folder(LINK_LIST, append=True)
        state_dir = txn.new_folder(CHECKPOINTS["links"], append=True)
        sort_columns = ["combo_no", "page_no", "link_no"]
        writes = [
            lambda: crawl_state.write_links(links_df, sort_columns, links_dir),
            lambda: crawl_state.write_checkpoint(state_lists, state_dir, self.now),
        ]
        run_concurrently(self.warehouse.spark, writes)
        return searches_df.withColumn("rows_saved", F.zeroifnull(F.array_size("links")))

    def plan_links(self, txn: Transaction) -> DataFrame:
        state_df = crawl_state.read_checkpoint(self.warehouse, "details")
        processed_lookup = LookupTable.of(
            crawl.explode_checkpoint_list(state_df, "processed_ids", "external_id")
        )
        state_dir = txn.new_folder(CHECKPOINTS["details"])
        crawl_state.write_checkpoint(
            {"processed_ids": processed_lookup.rows}, state_dir, self.now
        )

        links_df = crawl_state.read_links(self.warehouse)
        pending_df = checkpoint(
            processed_lookup.join_to(links_df, crawl.LISTING_KEY, "left_anti")
        )
        first_rows_df = pending_df.groupBy(*crawl.LISTING_KEY).agg(
            F.min("row_no").alias("first")
        )
        steps_df = LookupTable.of(first_rows_df).join_to(pending_df, crawl.LISTING_KEY)
        steps_df = steps_df.withColumn(
            "adds_state", F.col("row_no") == F.col("first")
        ).drop("first")
        steps_df = _with_step_numbers(
            checkpoint(steps_df), ["row_no"], processed_lookup.rows
        )
        pages_df = self.warehouse.read("detail_pages")
        return detail_pages.extract_linked_listings(
            pages_df, steps_df.withColumn("link_id", F.col("external_id"))
        )

    def save_links(self, txn: Transaction, processed_df: DataFrame) -> DataFrame:
        state_lists = {
            "processed_ids": processed_df.where("adds_state").select(
                "run_id", "link_id"
            )
        }
        state_dir = txn.new_folder(CHECKPOINTS["details"], append=True)
        writes = [
            lambda: crawl_state.export_and_queue_details(
                self.warehouse, txn, processed_df
            ),
            lambda: crawl_state.write_checkpoint(state_lists, state_dir, self.now),
        ]
        run_concurrently(self.warehouse.spark, writes)
        return processed_df.withColumn("rows_saved", F.col("extracted").cast("int"))

    def _log_rows(self, steps_df: DataFrame, phase: str) -> DataFrame:
        """Build checkpoint log rows. A run's first checkpoint also counts its initial state."""
        initial_state_count = F.when(
            F.col("checkpoint_no") == 1, F.max("given_state")
        ).otherwise(0)
        metrics_df = steps_df.groupBy("run_id", "checkpoint_no").agg(
            F.max("step").alias("handled"),
            (F.max("steps") - F.max("step")).alias("remaining"),
            F.sum("rows_saved").alias("rows_added"),
            (F.count_if("adds_state") + initial_state_count).alias("state_added"),
        )
        log_df = metrics_df.withColumns(
            {"phase": F.lit(phase), "saved_at": timestamp(self.now)}
        )
        return conform_to_schema(log_df, TABLES[CHECKPOINT_LOG])


def _with_step_numbers(
    steps_df: DataFrame, order: Sequence[str], initial_state_df: DataFrame
) -> DataFrame:
    """Number the steps within each run, and add the run's ``steps`` and ``given_state`` counts."""
    count_dfs = [df.groupBy("run_id").count() for df in (steps_df, initial_state_df)]
    totals_df = (
        count_dfs[0]
        .toDF("run_id", "steps")
        .join(count_dfs[1].toDF("run_id", "given_state"), "run_id", "left")
    )
    numbered_df = with_row_number(steps_df, ["run_id"], order, "step")
    return LookupTable.of(totals_df.fillna(0)).join_to(numbered_df, ["run_id"])
