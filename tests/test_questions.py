"""SQL questions with named tables, columns and values."""

from __future__ import annotations

import pytest

from readmit.plans.questions import ask, readmissions_by_group
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.001")


def test_values_are_data(spark, folder):
    count = "SELECT count(*) AS n FROM {patients} WHERE gender = :sex"
    assert ask(spark, folder, count, sex="F").first()["n"] > 0
    assert ask(spark, folder, count, sex="F' OR 'a' = 'a").first()["n"] == 0


def test_further_tables_and_columns(spark, folder):
    own = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert ask(spark, folder, "SELECT IDENTIFIER(:column) AS x FROM {own} WHERE k > :least", {"own": own}, column="v", least=1).collect() == [("b",)]


def test_missing_names_and_writing_statements_fail(spark, folder):
    for statement in ("SELECT * FROM {nothing}", "SELECT * FROM {patients} WHERE gender = :sex", "DROP TABLE IF EXISTS t", "CREATE TABLE t AS SELECT 1"):
        with pytest.raises(Exception):
            ask(spark, folder, statement).collect()


def test_groups_of_another_column_and_horizon(spark, folder):
    near, far = (readmissions_by_group(spark, folder, "insurance", days).collect() for days in (30, 90))
    assert [r.place for r in far] == list(range(1, len(far) + 1))
    assert {r.group_value: r.stays for r in near} == {r.group_value: r.stays for r in far}
    assert sum(r.readmitted for r in near) < sum(r.readmitted for r in far)
