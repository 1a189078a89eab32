from collections.abc import Iterator

import pytest

from civiscope.llm.corpus import BROADCAST_BYTES_SETTING
from tests.support import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def each_join(request, spark) -> Iterator[None]:
    """Run the test once with broadcast joins and once with shuffle joins."""
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield
