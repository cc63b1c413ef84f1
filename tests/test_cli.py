"""The command line runs a query by name and writes its result."""

from __future__ import annotations

import os

import pytest

from cohortrisk.__main__ import main, resolve
from cohortrisk.plans import records


def test_resolve_names():
    assert resolve("records.counts_by_exposure") is records.counts_by_exposure
    with pytest.raises(SystemExit):
        resolve("counts_by_exposure")
    with pytest.raises(SystemExit):
        resolve("records.no_such_query")


def test_writes_result(spark, sf001, scratch):
    out = os.path.join(scratch, "result")
    main(["records.counts_by_exposure", sf001, "--output", out])
    assert spark.read.parquet(out).count() == records.counts_by_exposure(spark, sf001).count()
