import os
from pathlib import Path

import pytest

from cradlewatch.operators.schedule import Schedule
from cradlewatch.session import build_session
from cradlewatch.sources.locations import read_schedule

pytest.register_assert_rewrite("tests.comparing")

# Due days for a synthetic vaccination schedule: one dose before birth and 18 from birth onwards.
SCHEDULE_DAYS = [-1, 0, 0, *[48] * 4, *[70] * 4, *[98] * 4, 270, 450, 720, 900]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def schedule_path(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("schedule") / "schedule.csv"
    lines = [
        f"{i},some age,{day},Vaccine {i % 4},{i // 4},"
        for i, day in enumerate(SCHEDULE_DAYS)
    ]
    path.write_text(
        "\n".join(["id,Age,In_days,Vaccine,Dose,Notes", *lines, '99,,soon,X,1,"a, b"'])
    )
    return str(path)


@pytest.fixture(scope="session")
def schedule(spark, schedule_path) -> Schedule:
    return Schedule.of(read_schedule(spark, schedule_path))
