"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.samples import flight, dirty_flights, random_flights


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run thousands of tiny queries, so planning and code generation dominate the runtime.
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        .config("spark.sql.session.timeZone", "America/Chicago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def realistic():
    """Dataset of 30,000 flights with a typical rate of data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty(tmp_path_factory):
    """Small dataset with many edge-case rows, where duplicates of one record make up a third of the flights."""
    flights = random_flights(900) + dirty_flights()
    reported = (
        random_flights(150, seed=5, year=2009, month=3, dayofmonth=7)
        + flights[:10]
        + dirty_flights()[::3]
    )
    return samples.write_tables(
        tmp_path_factory.mktemp("dirty"),
        n_files=3,
        flights=flights + [flight(dayofweek=2, origin="XDN")] * 600,
        old_flights=random_flights(340, seed=6, year=1990, taxiout="NA", tailnum="NA")
        + dirty_flights()[-60:],
        departures=random_flights(200, seed=7, uniquecarrier="NEW") + dirty_flights(),
        flight_reports=samples.feed(reported),
        flight_files=samples.file_rows(samples.make_delivery()),
        run_requests=samples.run_requests(),
    )


@pytest.fixture(scope="session")
def extreme(tmp_path_factory):
    """Small dataset with 32-bit integer boundary values."""
    int_max, int_min = 2**31 - 1, -(2**31)
    flights = random_flights(200, seed=8)
    flights += [
        flight(**{name: value})
        for name in samples.NUMERIC_COLUMNS
        for value in (int_max, int_max, int_min)
    ]
    flights += [
        flight(arrdelay=int_max, depdelay=int_min),
        flight(arrdelay=int_min, depdelay=int_max),
    ]
    tables = {
        "flights": flights,
        "old_flights": flights,
        "flight_reports": samples.feed(flights[190:]),
    }
    return samples.write_tables(
        tmp_path_factory.mktemp("extreme"), departures=flights, **tables
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Dataset of empty tables."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["realistic", "dirty"])
def data_dir(request):
    """Parametrize over the data directories suitable for model training."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["realistic", "dirty", "extreme", "empty"])
def any_data_dir(request):
    """Parametrize over all data directories."""
    return request.getfixturevalue(request.param)
