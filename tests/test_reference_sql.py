"""Every job with reference SQL equals DuckDB's answer on sf0.01 and the odd tables."""

import os

import pytest

from roundhouse.plans import jobs, reference
from tests.compare import diff_rows, duck_connect, rows_of_duck, rows_of_spark

NAMES = sorted(n.lower() for n in dir(reference)
               if n.isupper() and n != "CHECKED" and hasattr(jobs, n.lower()))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, duck_connect(d)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, dataset, name):
    data_dir, con = dataset
    cols, got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    dcols, want = rows_of_duck(con, getattr(reference, name.upper()))
    assert cols == dcols
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)
