"""Test that the Spark ML stages match the model package's batch and streaming predictions."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from forecourt.models.stages import ListingCleaner, PriceRegressor
from forecourt.plans import monitoring
from forecourt.sources.schemas import TABLES
from forecourt.sources.warehouse import Warehouse
from tests.brute_force.cleaning import rejection
from tests.support.tables import assert_same_rows, to_dicts, write_table


def test_loaded_pipeline_gives_same_batch_and_streaming_predictions(
    spark, tables, tmp_path, output_dir
):
    batch_predictions = to_dicts(
        monitoring.price_listings_with_pipeline(spark, tables.dir, output_dir)
    )
    assert len(batch_predictions) == sum(
        not rejection(row) for row in tables.raw_listings
    )
    warehouse = Warehouse(spark, output_dir)
    pipeline = PipelineModel.load(warehouse.location("pipelines/Ridge"))
    cleaner, model_stage = pipeline.stages

    cars_df = cleaner.transform(warehouse.read("raw_listings"))
    with_year_df = cars_df.withColumn("year", F.coalesce("model_year", "year"))
    assert_same_rows(
        model_stage.price_model.predict(with_year_df).select(
            "row_no", "predicted_price"
        ),
        batch_predictions,
    )
    assert model_stage.transform(cars_df[["brand"]]).columns == [
        "brand",
        "predicted_price",
    ]

    write_table(
        tmp_path / "landing" / "all.parquet", "raw_listings", tables.raw_listings
    )
    stream_df = spark.readStream.schema(TABLES["raw_listings"]).parquet(
        str(tmp_path / "landing")
    )
    writer = (
        pipeline.transform(stream_df).select("row_no", "predicted_price").writeStream
    )
    writer.trigger(availableNow=True).start(
        str(tmp_path / "priced"), checkpointLocation=str(tmp_path / "position")
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "priced")), batch_predictions)


def test_unfitted_pipeline_preserves_params_on_save_and_load(spark, tmp_path):
    regressor = PriceRegressor(
        modelName="RandomForest", settings='{"trees": 5}', predictionCol="kr"
    )
    Pipeline(stages=[ListingCleaner(), regressor]).save(str(tmp_path / "saved"))
    loaded = Pipeline.load(str(tmp_path / "saved")).getStages()[1]
    assert [
        loaded.getOrDefault(name) for name in ("modelName", "settings", "predictionCol")
    ] == ["RandomForest", '{"trees": 5}', "kr"]
