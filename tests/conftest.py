import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tabcompare-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Made-up small mixed-type table for the tests, with a null target, an unsupported date column, a
# constant column and a right-skewed column with values below -1.
MIXED_CSV = """row_id,Survived,tier,port,age,fare,balance,member,booked,const
1,0,3,S,22,7.25,-5.5,false,2020-01-01,1
2,1,1,C,38,71.9,120.0,true,2020-01-02,1
3,1,3,S,,7.9,0.0,false,2020-01-03,1
4,1,1,S,35,53.1,80.25,true,2020-01-04,1
5,0,3,,35,8.05,-0.9,false,2020-01-05,1
6,0,3,Q,,8.5,3.0,,2020-01-06,1
7,0,1,S,54,512.3,40.0,true,2020-01-07,1
8,0,3,C,0.8,21.0,,false,2020-01-08,1
9,1,2,Q,27,11.1,15.5,false,2020-01-09,1
10,,2,S,14,30.0,22.0,true,2020-01-10,1
"""


@pytest.fixture()
def mixed_csv(scratch):
    path = os.path.join(scratch, "mixed.csv")
    with open(path, "w") as f:
        f.write(MIXED_CSV)
    return path
