"""Jobs that reconcile listings with the image folder.

Each job lists the files in ``image_folder`` if given, or reads the ``image_files`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import images
from forecourt.sources.csv_files import write_csv
from forecourt.sources.image_folder import list_images
from forecourt.sources.scratch import checkpoint
from forecourt.sources.warehouse import Warehouse


def repair_image_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    image_folder: str | None = None,
) -> DataFrame:
    """Set or clear each car's image flag based on whether its file exists. Returns all cars."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    repaired = images.repair_image_columns(
        warehouse.read("cars"), list_image_files(warehouse, image_folder)
    )
    with warehouse.transaction("repair_image_flags") as txn:
        written = txn.replace(
            "cars",
            repaired,
            cleared_flags=F.col("cleared").isNotNull(),
            missing_files=F.col("cleared") == "file_missing",
            found_images=F.col("found"),
        )
    return written.select("id", "image_path", "image_downloaded", "cleared", "found")


def missing_image_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    image_folder: str | None = None,
) -> DataFrame:
    """Write a CSV work list of the exported listings whose image still needs downloading.

    Returns every listing that has an ``external_id``, with its image status.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    files = list_image_files(warehouse, image_folder)
    listings = checkpoint(
        images.get_image_status(warehouse.read("raw_listings"), files)
    )
    has_status = {
        name: F.col("status") == name for name in ("to_fetch", "exists", "no_url")
    }
    with warehouse.transaction("missing_image_worklist") as txn:
        write_csv(
            listings.where(has_status["to_fetch"]), txn.new_folder("image_worklist_csv")
        )
        txn.count(listings, total=True, **has_status)
    return listings


def audit_image_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    image_folder: str | None = None,
) -> DataFrame:
    """Classify image files by usage to find reclaimable storage and failed downloads.

    The result is saved as ``image_audit``. No image files are modified or deleted.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    files = images.classify_file_usage(
        list_image_files(warehouse, image_folder), warehouse.read("cars")
    )
    usage_conditions = {
        name: F.col("usage") == name for name in ("in_use", "unclaimed", "orphan")
    }
    with warehouse.transaction("audit_image_folder") as txn:
        return txn.replace(
            "image_audit", files, **usage_conditions, empty=F.col("is_empty")
        )


def list_image_files(warehouse: Warehouse, image_folder: str | None) -> DataFrame:
    """List the files in ``image_folder`` if given, or read the ``image_files`` table."""
    if image_folder is None:
        return warehouse.read("image_files")
    return checkpoint(list_images(warehouse.spark, image_folder))
