import re
from collections.abc import Iterator

import pytest

from tests.support import recorded_plans


@pytest.fixture
def jvm_only() -> Iterator[None]:
    """Fail the test if any query plan has a Python UDF, Cartesian product or nested loop join."""
    with recorded_plans() as plans:
        yield
    assert plans
    assert not re.findall(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
