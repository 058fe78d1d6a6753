"""Every job that has reference SQL returns the same rows as that SQL, on clean and odd data."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_columns, assert_same_rows, duck

PLAN_MODULES = ("patients", "claims", "labs", "warehouse", "population", "outreach", "deliveries", "extracts", "findings", "streams")


def _pairs():
    out = []
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"clinarc.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{mod_name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
@pytest.mark.parametrize("which", ["small_root", "odd_root", "empty_root"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    con = duck(root)
    df = fn(spark, root)
    assert_same_columns(df, con, sql)
    assert_same_rows(df, con, sql)
