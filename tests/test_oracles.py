"""Every query that has a DuckDB statement returns the same rows as that statement."""

import importlib

import pytest

from conftest import sf_dir
from oracle import assert_same

MODULES = ["geo", "cytometry", "genes", "apps", "images"]
CASES = []
for mod_name in MODULES:
    mod = importlib.import_module(f"tessera.plans.{mod_name}")
    for attr in sorted(dir(mod)):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            fn = attr[:-4].lower()
            if hasattr(mod, fn):
                CASES.append((mod_name, fn, attr))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,fn,attr", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, mod_name, fn, attr, data):
    mod = importlib.import_module(f"tessera.plans.{mod_name}")
    path = sf_dir(data)
    assert_same(getattr(mod, fn)(spark, path), path, getattr(mod, attr))


def test_cases_cover_families():
    assert {c[0] for c in CASES} == set(MODULES)
