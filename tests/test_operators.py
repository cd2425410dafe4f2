"""Tests for the generic operators, including with broadcasts disabled and data spread over multiple partitions."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
import pytest

from keepline.operators import components, ordered, unique_keys
from keepline.operators.components import connected_components
from keepline.operators.joins import lookup_join, prefilter_by_keys
from keepline.operators.unique_keys import resolve_unique_conflicts
from keepline.sources.scratch import materialize
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sessions import with_fixed_partitions


def make_df(session, **columns):
    return session.createDataFrame(pa.table(columns))


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame (1/3 hot key, 1/6 null keys) and a lookup table missing every tenth key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 != 1 THEN id % 997 END AS key"
    session = with_fixed_partitions(spark, 8, broadcasts=False)
    lookup_df = (
        session.range(1000)
        .filter("id % 10 != 0")
        .selectExpr("id AS key", "id * 2 AS value")
    )
    return session.range(12_000).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(lopsided, how):
    df, lookup_df = lopsided
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, ["key"], "id", how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_matches_hot_key_across_integer_types(lopsided):
    df, lookup_df = lopsided
    int_keys_df = lookup_df.selectExpr("CAST(key AS int) AS key")
    assert (
        lookup_join(df, int_keys_df, ["key"], "id", "inner").count()
        == df.join(lookup_df, "key").count()
    )


def test_lookup_join_spreads_hot_key_across_partitions(lopsided):
    joined_df = lookup_join(*lopsided, ["key"], "id").selectExpr(
        "key", "value", "spark_partition_id() AS task"
    )
    rows = collect_rows(joined_df)
    assert len({row["task"] for row in rows if row["key"] == 1}) >= 4
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 4


def test_prefilter_by_small_batch_avoids_shuffling_large_table(spark):
    large_df = spark.range(10**7).selectExpr("id AS key", "id + 1 AS value")
    batch_df = make_df(spark, key=[5, 5, 70])
    filtered_df = prefilter_by_keys(large_df, batch_df, ["key"])
    assert sorted(row.value for row in filtered_df.collect()) == [6, 71]
    assert (
        "SortMergeJoin"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("limit", [10**6, 2**63 - 1], ids=["dense", "sparse"])
def test_row_numbers_have_no_gaps(unassisted, limit):
    rng = random.Random(1)
    positions = list(
        {rng.randint(-limit, limit) for _ in range(3000)} | {-limit, limit}
    )
    numbered_df = ordered.number_rows(
        make_df(unassisted, position=positions), "position", "n", after=-7
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        (p, n) for n, p in enumerate(sorted(positions), start=-6)
    ]


def test_scan_groups_computes_running_total_and_lead_across_partitions(unassisted):
    rng = random.Random(2)
    groups = [
        rng.choice(["hot", "hot", None, str(rng.randrange(40))]) for _ in range(2000)
    ]
    values = [rng.choice([None, None, -3, 1, 8]) for _ in groups]
    df = make_df(unassisted, name=groups, step=range(len(groups)), value=values)
    scanned_df = ordered.scan_groups(
        df, ["name"], ["step"], {"total": "value"}, {"following": "value"}
    )

    expected = []
    for _, group_rows in groupby(
        sorted(collect_rows(df), key=lambda row: str(row["name"])),
        lambda row: row["name"],
    ):
        group_rows = list(group_rows)
        running_totals = accumulate(row["value"] or 0 for row in group_rows)
        lead_values = [row["value"] for row in group_rows[1:]] + [None]
        expected += [
            row | {"total": a, "following": b}
            for row, a, b in zip(group_rows, running_totals, lead_values)
        ]
    assert_same_rows(collect_rows(scanned_df), expected)


def test_conflict_chain_across_ranges_matches_sequential_inserts(spark):
    rng = random.Random(3)
    chain = [(f"id{n // 2}", f"mail{(n + 1) // 2}") for n in range(600)]
    noise = [
        (f"x{rng.randrange(300)}", rng.choice([None, "hot", f"y{rng.randrange(300)}"]))
        for _ in chain
    ]
    records = [record for pair in zip(chain, noise) for record in pair]
    seen_ids = {"x1"}
    seen_emails = {"y1"}
    expected = []
    for line, (key, email) in enumerate(records):
        if key not in seen_ids and email not in seen_emails:
            seen_ids.add(key)
            seen_emails |= {email} - {None}
            expected.append(line)

    session = with_fixed_partitions(spark, 3, broadcasts=True)
    df = make_df(
        session,
        line=range(len(records)),
        id=[r[0] for r in records],
        email=[r[1] for r in records],
    )
    stored_df = make_df(session, id=["x1", "z"], email=[None, "y1"])
    assert (
        sorted(
            row.line
            for row in resolve_unique_conflicts(
                df, stored_df, "line", ["id", "email"]
            ).collect()
        )
        == expected
    )


def test_long_conflict_chain_resolves_in_logarithmic_sweeps(spark, monkeypatch):
    sweep_calls = []
    original_range_sweep = unique_keys._range_sweep
    monkeypatch.setattr(
        unique_keys,
        "_range_sweep",
        lambda: sweep_calls.append(None) or original_range_sweep(),
    )
    # Build a conflict chain of 4,000 rows in which every third row is duplicated.
    ids_df = (
        with_fixed_partitions(spark, 16, broadcasts=True)
        .range(8000)
        .filter("id % 2 = 0 OR id % 3 = 0")
    )
    df = ids_df.selectExpr(
        "id AS line", "id DIV 4 AS account", "(id + 2) DIV 4 AS email"
    )

    inserted_df = resolve_unique_conflicts(
        df, df.filter("false"), "line", ["account", "email"]
    )
    assert sorted(row.line for row in inserted_df.collect()) == list(range(0, 8000, 4))
    assert len(sweep_calls) <= 2 * math.log2(16)


@pytest.mark.parametrize("local_edges", [80, 10_000])
def test_connected_components_of_long_chain_star_and_pair(
    spark, monkeypatch, local_edges
):
    monkeypatch.setattr(components, "LOCAL_EDGES", local_edges)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(2001, 2000), (7, 7)]
    )
    edges_df = materialize(
        make_df(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    labels = dict(map(tuple, connected_components(edges_df).collect()))
    assert sorted(Counter(labels.values()).values()) == [2, 301, 400]
    assert all(node // 1000 == component // 1000 for node, component in labels.items())
