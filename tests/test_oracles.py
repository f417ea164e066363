"""Each job with a DuckDB statement of its result must return exactly that bag of rows."""

import pytest

from loanflow import jobs
from loanflow.oracles import oracle_queries
from tests.compare import assert_same_bag, duck
from tests.conftest import data_dir

ORACLES = oracle_queries()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, dataset, name, scratch):
    base = data_dir(dataset)
    fn = getattr(jobs, name)
    kwargs = {"output_path": f"{scratch}/out"} if "output_path" in fn.__code__.co_varnames else {}
    assert_same_bag(fn(spark, base, **kwargs), duck(base), ORACLES[name])
