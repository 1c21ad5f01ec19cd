"""Tests for the shuffle volume of the spell suggestion job."""

import random

from tests.costs import measure_shuffle_bytes
from tomegraph.jobs.models import suggest_spells
from tomegraph.session import temporary_settings
from tomegraph.sources.tables import SCHEMAS


def test_links_are_not_shuffled_during_candidate_scoring(spark):
    # The synthetic links are long, and random so that they do not compress.
    links = [random.Random(n).randbytes(20_000).hex() for n in range(12)]
    spell_lists = [
        ["a", "shared", *(f"pair {m}:{k}" for k in range(4))] for m in range(6)
    ]
    records = [
        (0, None, spell_lists[n // 2], link, None) for n, link in enumerate(links)
    ]
    creatures = spark.createDataFrame(records, SCHEMAS["creatures"]).coalesce(1)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: suggest_spells(creatures).rows.collect()
        )

    expected = [
        (link, position, spell, "a")
        for n, link in enumerate(links)
        for position, spell in zip(
            range(1, 11),
            (f"pair {m}:{k}" for m in range(6) if m != n // 2 for k in range(4)),
        )
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)
    assert (
        0
        < shuffle_bytes
        < 5 * sum(len(spells) * len(link) for _, _, spells, link, _ in records)
    )
