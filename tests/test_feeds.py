"""Feed naming rules, without Spark."""

import pytest

from tripmart.feeds import GREEN, HVFHV, YELLOW, feed, month_in, months_between, raw_table_name


def test_file_and_table_names():
    assert HVFHV.file_name("2023-04") == "fhvhv_tripdata_2023-04.parquet"
    assert HVFHV.file_path("/land/", "2023-04") == "/land/hvfhv/fhvhv_tripdata_2023-04.parquet"
    assert GREEN.table_name("2023-11") == "bronze_green_2023_11"
    assert raw_table_name("hvfhv", "2024-01") == "bronze_hvfhv_2024_01"
    with pytest.raises(ValueError):
        raw_table_name("yellow", "2023-1")


def test_month_of_a_file_name():
    assert YELLOW.month_of("yellow_tripdata_2023-05.parquet") == "2023-05"
    assert HVFHV.month_of("fhvhv_tripdata_2023-05.parquet") == "2023-05"
    assert HVFHV.month_of("hvfhv_tripdata_2023-05.parquet") is None
    assert YELLOW.month_of("yellow_tripdata_2023-05.csv") is None
    assert month_in("green_tripdata_2023-02.parquet") == "2023-02"


def test_months_between_crosses_years():
    assert months_between("2022-11", "2023-02") == ["2022-11", "2022-12", "2023-01", "2023-02"]
    assert months_between("2023-03", "2023-02") == []


def test_mappings_and_lookup():
    assert HVFHV.required_columns == ["base_passenger_fare", "pickup_datetime", "dropoff_datetime"]
    assert GREEN.source_of("tpep_pickup_datetime") == "lpep_pickup_datetime"
    assert feed("green") is GREEN and feed(GREEN) is GREEN
    with pytest.raises(ValueError):
        feed("purple")
