"""Reconcile listings and stored cars with the files in the image folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import ColumnOrName, to_column, null_if, present
from forecourt.functions.urls import base_name, image_file_name
from forecourt.operators.joins import LookupTable, with_membership_flag
from forecourt.operators.merge import MERGE_RESULT_COLUMNS, update_rows
from forecourt.settings import IMAGE_FOLDER

IMAGE_COLUMNS = ("image_path", "image_downloaded")


def with_file_exists_flag(
    df: DataFrame, files: DataFrame, file_name: ColumnOrName, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``file_name`` exists in ``files``."""
    keyed_df = df.withColumn("_file", to_column(file_name))
    file_names = files.select(F.col("file_name").alias("_file"))
    return with_membership_flag(keyed_df, file_names, "_file", flag_col).drop("_file")


def repair_image_columns(cars: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile each car's image flag and path with the folder, adding ``cleared`` and ``found``.

    Repairs are computed on a four-column projection, and only the repaired rows are joined back.
    """
    cars_with_defaults = cars.withColumns(
        {"cleared": F.lit(None).cast("string"), "found": F.lit(False)}
    )
    repairs = LookupTable.of(compute_flag_repairs(cars, files))
    return update_rows(
        cars_with_defaults, repairs, "id", [*IMAGE_COLUMNS, "cleared", "found"]
    ).drop(*MERGE_RESULT_COLUMNS)


def compute_flag_repairs(cars: DataFrame, files: DataFrame) -> DataFrame:
    """Return the IDs of cars that need repair, with corrected image columns and the reasons.

    ``image_downloaded`` is cleared if the path is empty or the file is missing. It is then set
    for any unflagged car that has a file named after its listing number.
    """
    projected = cars.select("id", "external_id", "image_path", "image_downloaded")
    is_flagged = F.col("image_downloaded").eqNullSafe(True)
    flagged_cars = with_file_exists_flag(
        projected.where(is_flagged), files, base_name("image_path"), "on_disk"
    )
    clear_reason = F.when(null_if("image_path", "").isNull(), "no_path").when(
        ~F.col("on_disk"), "file_missing"
    )
    cleared_cars = (
        flagged_cars.withColumn("cleared", clear_reason)
        .dropna(subset=["cleared"])
        .withColumns(
            {"image_path": null_if("image_path", ""), "image_downloaded": F.lit(False)}
        )
        .drop("on_disk")
    )
    unflagged_cars = projected.where(~is_flagged).unionByName(
        cleared_cars, allowMissingColumns=True
    )

    expected_file = image_file_name("external_id")
    is_found = F.col("found")
    repairs = (
        with_file_exists_flag(unflagged_cars, files, expected_file, "found")
        .where(is_found | F.col("cleared").isNotNull())
        .withColumns(
            {
                "image_path": F.when(
                    is_found, F.concat(F.lit(IMAGE_FOLDER), expected_file)
                ).otherwise(F.col("image_path")),
                "image_downloaded": is_found,
            }
        )
    )
    return repairs.select("id", *IMAGE_COLUMNS, "cleared", "found")


def get_image_status(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Return the image file name and status of each listing that has an ``external_id``.

    The status is 'no_url', 'exists' or 'to_fetch'.
    """
    listing_images = listings.where(F.col("external_id") != "").select(
        "row_no",
        "external_id",
        "image_url",
        image_file_name("external_id").alias("file_name"),
    )
    status = (
        F.when(present("image_url").isNull(), "no_url")
        .when(F.col("on_disk"), "exists")
        .otherwise("to_fetch")
    )
    checked = with_file_exists_flag(listing_images, files, "file_name", "on_disk")
    return checked.select(*listing_images.columns, status.alias("status"))


def classify_file_usage(files: DataFrame, cars: DataFrame) -> DataFrame:
    """Return each file with its ``usage`` category and an ``is_empty`` flag.

    A file is 'in_use' if a car's ``image_path`` references it, 'unclaimed' if it only matches a
    car's listing number, and 'orphan' otherwise.
    """
    files = files.select("file_name", "size_bytes")
    for flag_col, file_name in {
        "named": base_name("image_path"),
        "own": image_file_name("external_id"),
    }.items():
        files = with_membership_flag(
            files, cars.select(file_name.alias("file_name")), "file_name", flag_col
        )
    usage = (
        F.when(F.col("named"), "in_use")
        .when(F.col("own"), "unclaimed")
        .otherwise("orphan")
    )
    return files.select(
        "file_name",
        "size_bytes",
        usage.alias("usage"),
        F.expr("size_bytes = 0 AS is_empty"),
    )
