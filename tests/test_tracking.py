"""Orders followed to the door over two streams."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from basketflow.streaming import tracking
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_way_to_the_door_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(tracking.order_to_door_job(spark, data_dir), duck(data_dir), tracking.ORDER_TO_DOOR_SQL)
