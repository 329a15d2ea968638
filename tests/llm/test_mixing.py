"""Test source mixing against a reference that iteratively redistributes the excess from capped sources."""

from __future__ import annotations

import math
import random
from itertools import cycle

import pytest

from tests.support import as_pandas, make_df, get_explain_output, rows
from tickbars.llm.mixing import apply_mix, weight_by_name, plan_mix, weight_round_robin
from tickbars.session import scoped_settings

SOURCE_DOCS_DDL = "doc_id bigint, text string, source string"
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def compute_expected_targets(sizes, weights, volume, max_repeats):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget = volume * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def test_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {"B": 40, "a": 900, "b": 150, "\uffff": 300, "\U0001f319": 200, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_df(
        spark,
        SOURCE_DOCS_DDL,
        [(i, "w " * rng.choice([0, 5, 5, 30, i]), s) for i, s in enumerate(sources)],
    )
    plan_df = plan_mix(docs, weight_round_robin([3, 1, 2]), 1.5, 2)
    assert not any(
        name in get_explain_output(plan_df) for name in ("Python", "Arrow", "Pandas")
    )

    by_source = as_pandas(plan_df).fillna({"source": "null"}).groupby("source")
    weights = dict(zip([source or "null" for source in counts], [3, 1, 2] * 2))
    targets = compute_expected_targets(
        by_source["size"].sum().to_dict(), weights, 1.5, 2
    )
    for source, group in by_source:
        rate = targets[source] / group["size"].sum()
        assert list(group["target"]) == pytest.approx([targets[source]] * len(group))
        assert set(group["copies"]) <= {math.floor(rate), math.ceil(rate)}
        assert abs(group["copies"].sum() - rate * len(group)) < 1
        assert (
            abs((group["copies"] * group["size"]).sum() - targets[source])
            <= group["size"].max()
        )

    with scoped_settings(spark, MANY_PARTITIONS_CONF):
        assert rows(
            plan_mix(docs.repartition(5), weight_round_robin([3, 1, 2]), 1.5, 2)
        ) == rows(plan_df)
    assert rows(plan_mix(docs, weight_round_robin([3, 1, 2]), 1.5, 2, seed=1)) != rows(
        plan_df
    )


@pytest.mark.parametrize("volume", [0.5, 1.99, 2.5])
def test_supports_one_source_per_document(spark, volume):
    rng = random.Random(1)
    sizes = {f"site{i:04}": rng.choice([1, 2, 7, 60, 400]) for i in range(2_000)}
    docs = make_df(
        spark,
        SOURCE_DOCS_DDL,
        [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())],
    )
    with scoped_settings(spark, MANY_PARTITIONS_CONF):
        actual = dict(
            rows(
                plan_mix(docs, weight_round_robin([3, 0.1, 2]), volume, 2),
                "source",
                "target",
            )
        )
    assert actual == pytest.approx(
        compute_expected_targets(sizes, dict(zip(sizes, cycle([3, 0.1, 2]))), volume, 2)
    )


def test_apply_mix_replicates_rows_and_drops_unweighted_or_empty_sources(spark):
    records = [
        (1, "a b", None),
        (1, "a b", None),
        (2, None, None),
        (3, "c d", "unnamed"),
        (4, "", "empty"),
    ]
    docs = make_df(
        spark,
        f"{SOURCE_DOCS_DDL}, copies string, copy string",
        [(*row, "own", "old") for row in records],
    )
    mixed_df = apply_mix(
        docs,
        plan_mix(docs, weight_by_name({None: 1, "empty": 5}), volume=9, max_repeats=2),
    )
    assert rows(mixed_df, "doc_id", "copies", "copy") == [
        (1, "own", 1),
        (1, "own", 2),
        (2, "own", 1),
        (2, "own", 2),
    ]
