"""Jobs that publish and sync ``cars`` as a session catalog table for SQL users.

The table is bucketed by ``id`` to avoid skew: unlike ``id``, ``external_id`` and ``url`` can be
null or shared by any number of cars.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.concurrency import run_concurrently
from forecourt.operators import cleaning, images, integrity, loading, merge
from forecourt.operators.joins import LookupTable
from forecourt.operators.legacy_cleaning import BATCH_COLUMNS
from forecourt.operators.loading import KEY
from forecourt.operators.partitioning import repartition_small_scan
from forecourt.plans import legacy
from forecourt.plans.images import list_image_files
from forecourt.plans.loads import read_export
from forecourt.reporting import observe_counts, report
from forecourt.settings import JOB_TIME
from forecourt.sources.named_tables import NamedTable
from forecourt.sources.schemas import CARS
from forecourt.sources.scratch import create_local_df, stage
from forecourt.sources.warehouse import Warehouse

_REQUIRED_COLUMNS = [*BATCH_COLUMNS, "id", KEY, *images.IMAGE_COLUMNS]


def publish_cars_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Save all cars as a new catalog table under ``output_dir`` and return its contents."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    table_dir = f"{warehouse.output_dir}/named_tables/{table_name}"
    return NamedTable.create(
        warehouse.read("cars"), table_name, table_dir, "id", buckets
    ).read()


def sync_named_cars_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    csv_path: str | None = None,
    legacy_csv_path: str | None = None,
    image_folder: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Sync a cars catalog table with both exports and the image folder in a single write.

    In order: update by URL from the legacy export, upsert and backfill from the crawler's export,
    then repair the image flags. Inputs without a path are read from their tables in ``data_dir``.
    Fails if a required column is missing from the target table or has the wrong type. Returns
    the updated table with each car's upsert ``action``.
    """
    warehouse = Warehouse(spark, data_dir)
    table = NamedTable(spark, table_name)
    cars = table.read()
    merge.check_columns(
        create_local_df(spark, [], CARS), cars.schema, _REQUIRED_COLUMNS
    )
    export = read_export(warehouse, csv_path)
    backfill_columns = cleaning.backfill_columns()
    batch_tasks = [
        lambda: legacy.prepare_batch(warehouse, legacy_csv_path),
        lambda: loading.clean_latest_listings(export, now).listings,
        lambda: loading.get_latest_values(
            repartition_small_scan(export), backfill_columns
        ).listings,
    ]
    legacy_batch, upsert_batch, backfill_batch = run_concurrently(spark, batch_tasks)

    # Resolve ids for existing and new cars together, so each batch is shuffled by key only once.
    new_keys = stage(
        merge.get_unmatched_rows(cars, upsert_batch, [KEY]).select("id", KEY).distinct()
    )
    id_mapping = cars.selectExpr("id", KEY, "false AS _is_new").union(
        new_keys.selectExpr("*", "true")
    )

    def apply_updates(
        df: DataFrame,
        batch: LookupTable | DataFrame,
        join_key: str,
        columns: Sequence[str],
    ) -> DataFrame:
        """Merge a small batch on ``join_key``, or changes with resolved target ids on ``id``."""
        update_columns = [
            name
            for name in columns
            if name in cars.columns and name not in ("id", join_key)
        ]
        if isinstance(batch, LookupTable):
            return merge.update_rows(df, batch, join_key, update_columns)
        return merge.update_by_id(df, batch, update_columns)

    def split_existing_and_new(
        batch: LookupTable,
    ) -> tuple[LookupTable | DataFrame, ...]:
        if batch.is_small:
            return batch, batch
        changes = merge.resolve_target_ids(batch, id_mapping, KEY, keep=["_is_new"])
        return changes.where("NOT _is_new"), changes.where("_is_new")

    legacy_batch = (
        legacy_batch
        if legacy_batch.is_small
        else merge.resolve_target_ids(legacy_batch, cars, "url")
    )
    (updates, inserts), (existing_backfill, new_backfill) = map(
        split_existing_and_new, (upsert_batch, backfill_batch)
    )
    existing_cars = apply_updates(cars, legacy_batch, "url", BATCH_COLUMNS).to(
        cars.schema
    )
    existing_cars = apply_updates(existing_cars, updates, KEY, CARS.names)
    existing_cars = existing_cars.withColumn(
        "_action", F.when(F.col("matched"), "updated").otherwise("kept")
    )
    existing_cars = apply_updates(
        existing_cars.drop(*merge.MERGE_RESULT_COLUMNS),
        existing_backfill,
        KEY,
        backfill_columns,
    ).drop(*merge.MERGE_RESULT_COLUMNS)

    new_cars = (
        upsert_batch.rows.join(new_keys, KEY, "left_semi")
        if upsert_batch.is_small
        else inserts
    )
    new_cars = apply_updates(
        merge.conform_to_schema(new_cars, cars.schema),
        new_backfill,
        KEY,
        backfill_columns,
    )
    new_cars = new_cars.drop(*merge.MERGE_RESULT_COLUMNS).withColumn(
        "_action", F.lit("inserted")
    )

    car_status, observation = observe_counts(
        existing_cars.unionByName(new_cars).select(
            "id", KEY, *images.IMAGE_COLUMNS, "_action"
        ),
        rows_before=F.col("_action") != "inserted",
        rows_after=True,
        net_change=F.col("_action") == "inserted",
    )
    car_status = stage(car_status)
    repairs = stage(
        images.compute_flag_repairs(
            car_status, list_image_files(warehouse, image_folder)
        )
    )
    existing_cars, new_cars = (
        merge.update_by_id(df, repairs, images.IMAGE_COLUMNS)
        for df in (existing_cars, new_cars)
    )
    table.replace(existing_cars.unionByName(table.laid_out(new_cars)))

    report("sync_named_cars_table", table=table_name, **observation.get)
    report(
        "verify_cars_table", **integrity.summarise_table(table.read()).first().asDict()
    )
    return table.read().join(car_status.selectExpr("id", "_action AS action"), "id")
