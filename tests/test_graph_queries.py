"""Pattern, path and aggregate jobs against their SQL statements."""

import pytest

from tests.compare import assert_same
from tripleflow.plans import graph_queries as Q

CASES = [(getattr(Q, name[:-4].lower()), getattr(Q, name))
         for name in dir(Q) if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf_small", "odd_root"])
def test_matches_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert_same(job(spark, root), sql, root)
