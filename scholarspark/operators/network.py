"""The collaboration network, stored as a bipartite graph for iterative message-passing algorithms.

A work with k authors has k edges rather than k(k-1)/2 co-author pairs, so cost is linear in team size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from scholarspark.runtime.scratch import ScratchSpace
from scholarspark.runtime.session import run_concurrently

# A person's works are split into buckets of about this size, so no row or task holds all of a hub's edges.
WORKS_PER_PARTITION = 20_000
# A hash join avoids sorting but cannot spill, so it is used only up to this many edges per partition.
_EDGES_PER_HASH_TABLE = 2_000_000


class AuthorshipGraph:
    """A bipartite graph of person and work ids, stored as adjacency lists in both directions.

    ``persons`` maps each ``person`` id to its ``name`` and ``paper_count``. Ids are assigned by descending
    paper count and then by name, so their relative order does not depend on the input partitioning.
    Ids are materialized as soon as they are assigned, so executor loss cannot change them.
    """

    def __init__(
        self,
        teams: DataFrame,
        scratch: ScratchSpace,
        works_per_bucket: int = WORKS_PER_PARTITION,
    ):
        teams_with_ids = teams.select(
            monotonically_increasing_id().alias("work"), "team"
        )
        authorships = scratch.store(
            teams_with_ids.select("work", explode("team").alias("name"))
        )
        self.persons = scratch.store(
            authorships.groupBy("name")
            .agg(count("*").alias("paper_count"))
            .orderBy(desc("paper_count"), "name")
            .withColumn("person", monotonically_increasing_id())
        )
        self._parts = ceil(col("paper_count") / works_per_bucket)
        edges = authorships.join(self.persons, "name").withColumn(
            "part", pmod(xxhash64("work"), self._parts)
        )
        self._works_of, self._persons_of, (max_paper_count, edge_count) = (
            run_concurrently(
                teams.sparkSession,
                lambda: scratch.store(
                    edges.groupBy("person", "part").agg(
                        collect_list("work").alias("works")
                    )
                ),
                lambda: scratch.store(
                    edges.groupBy("work").agg(collect_list("person").alias("persons"))
                ),
                lambda: self.persons.agg(F.max("paper_count"), F.sum("paper_count"))
                .fillna(0)
                .first(),
            )
        )
        self._has_hubs = max_paper_count > works_per_bucket
        num_partitions = int(
            teams.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._join_method = (
            "shuffle_hash"
            if edge_count <= num_partitions * _EDGES_PER_HASH_TABLE
            else "merge"
        )

    def to_works(self, messages: DataFrame) -> DataFrame:
        """Replicate each row of ``messages`` (``person``, ``paper_count``, ...) for every ``work`` of that person.

        The result is partitioned by work. A work's few authors are rarely in the same task, so map-side
        aggregation before that shuffle would cost more than it saves.
        """
        join_keys = ["person"]
        if self._has_hubs:
            # Salting the join key with ``part`` spreads a hub across tasks, at the cost of an extra shuffle.
            join_keys.append("part")
            messages = messages.withColumn(
                "part", explode(sequence(lit(0), self._parts - 1))
            )
        joined = self._works_of.join(messages.hint(self._join_method), join_keys)
        return (
            joined.withColumn("work", explode("works"))
            .drop("works", "part")
            .repartition("work")
        )

    def to_persons(self, messages: DataFrame) -> DataFrame:
        """Replicate each row of ``messages`` (``work``, ...) for every ``person`` on that work."""
        joined = self._persons_of.join(messages.hint(self._join_method), "work")
        return joined.withColumn("person", explode("persons")).drop("persons")
