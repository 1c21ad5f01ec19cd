"""Spell sets per creature. Each creature is keyed by ``link`` and has the distinct spells from all its records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tomegraph.operators.skew import skew_join
from tomegraph.scratch import MaterializedTable, save
from tomegraph.session import partitions_for

# Estimated fan-out of pair generation, which Spark cannot account for when sizing the upstream partitions.
_PAIRS_PER_INPUT_ROW = 8


@dataclass(frozen=True)
class Repertoires:
    """Creature-to-spell mapping, with each spell encoded as an integer ``token`` in ascending order of frequency.

    ``holdings`` has ``link``, ``token`` and the spell's ``n_holders``; ``spells`` has ``token``, ``spell`` and
    ``n_holders``; ``sizes`` has ``link`` and the ``size`` of its spell set.
    """

    holdings: MaterializedTable
    spells: MaterializedTable
    sizes: MaterializedTable

    @classmethod
    def of(cls, pairs: DataFrame) -> Repertoires:
        """Encode and count distinct (``link``, ``spell``) rows. Materialize them first: they are read three times."""
        counts = (
            pairs.groupBy("spell")
            .agg(count("*").alias("n_holders"))
            .orderBy("n_holders", desc("spell"))
        )
        spells = save(
            counts.selectExpr(
                "monotonically_increasing_id() AS token", "spell", "n_holders"
            )
        )
        sizes = save(
            pairs.groupBy("link").agg(count("*").alias("size")), largest=F.max("size")
        )
        return cls(
            save(
                skew_join(pairs, spells, "spell").select("link", "token", "n_holders")
            ),
            spells,
            sizes,
        )

    @property
    def largest(self) -> int:
        """The size of the largest spell set."""
        return self.sizes.totals["largest"] or 0

    @property
    def pairing_partitions(self) -> int:
        """The number of partitions to use for pair generation."""
        return partitions_for(
            self.holdings.rows.sparkSession, self.holdings.n_rows * _PAIRS_PER_INPUT_ROW
        )


def distinct_creature_spells(creatures: DataFrame) -> DataFrame:
    """Return the distinct (``link``, ``spell``) pairs across all records, excluding empty spell names."""
    return (
        creatures.selectExpr("link", "explode(spells) AS spell")
        .filter("spell != ''")
        .distinct()
    )
