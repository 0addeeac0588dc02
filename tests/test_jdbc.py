"""The JDBC extract-load's guard against a target that its own query reads (no database
is needed to check it)."""

from __future__ import annotations

import pytest

from lineforge.plans.actors import LOW_ID_ACTORS_QUERY, jdbc_extract_load
from lineforge.sources.jdbc import query_reads_table


def test_query_reads_table():
    assert query_reads_table(LOW_ID_ACTORS_QUERY, "actor")
    assert query_reads_table(LOW_ID_ACTORS_QUERY, "films.actor_info")
    assert query_reads_table(LOW_ID_ACTORS_QUERY, "ACTOR")
    assert not query_reads_table(LOW_ID_ACTORS_QUERY, "target_table")
    assert not query_reads_table(LOW_ID_ACTORS_QUERY, "shop.target_table")


def test_extract_load_refuses_its_own_source_before_connecting(spark):
    with pytest.raises(ValueError):
        jdbc_extract_load(spark, "jdbc:none://unused", LOW_ID_ACTORS_QUERY, "actor_info")
