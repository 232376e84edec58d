"""Request-driven expansion queries on the smallest tables, checked against each other."""

import pytest

from tests.conftest import data_dir
from trendweave.plans.inputs import Inputs
from trendweave.sources.tables import read_table


def test_earlier_inputs_equal_those_of_the_earlier_messages(spark):
    from pyspark.sql import functions as F

    base, since = data_dir("sf0.001"), 1774000000
    inp = Inputs(spark, base)
    alone = Inputs(spark, base, messages=inp.messages.where(F.unix_seconds("arrived_at") < since))
    got, want = (sorted(map(tuple, i.edges.collect())) for i in (inp.arrived_before(since), alone))
    assert got == want and 0 < len(got) < inp.edges.count()
