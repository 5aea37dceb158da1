"""Functions called from SQL give what the column functions give."""

from pyspark.sql import functions as F

from tidemark.functions import CityBox, GeoGrid, register_functions, time_diff_ms


def test_named_functions_match_column_functions(spark):
    box, grid = CityBox(), GeoGrid()
    register_functions(spark, box, grid)
    rows = [(-74.05, 41.0), (-73.7, 40.5), (-73.9986, 40.99875), (-74.06, 41.1), (-73.91234, 40.71), (None, 40.7), (0.0, 0.0)]
    points = spark.createDataFrame(rows, "lon double, lat double").withColumn("cell", grid.cell_id(F.col("lon"), F.col("lat")))
    points = points.withColumns({"a": F.timestamp_millis((F.col("lat") * 1e9).cast("long")), "b": F.timestamp_millis(F.lit(7))})
    lon, lat, cell = F.col("lon"), F.col("lat"), F.col("cell")
    wanted = points.select(
        box.contains(lon, lat), "cell", grid.area_id(lon, lat), grid.center_lon(cell), grid.center_lat(cell), time_diff_ms("a", "b")
    )
    found = spark.sql(
        "SELECT in_city_box(lon, lat), cell_id(lon, lat), area_id(lon, lat), cell_center_lon(cell), cell_center_lat(cell), time_diff_ms(a, b) FROM {p}",
        p=points,
    )
    assert list(map(tuple, found.collect())) == list(map(tuple, wanted.collect()))
