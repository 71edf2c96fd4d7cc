"""Integrity audits of WARC collection replicas using Merkle trees.

The leaves of a replica's tree are its records. Higher levels are progressively wider offset ranges,
then files, hash buckets of files (``shelves``) and the root. Ranges depend only on offset and
buckets only on file path, so corruption changes only the nodes on its path to the root. Matching
roots mean identical replicas; otherwise the audit descends only into mismatched branches. Trees are
plain tables, so they can be saved as a baseline for later audits.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillvine.llm.corpus import materialise
from tillvine.llm.warc import hash_records
from tillvine.operators.joins import semi_join
from tillvine.session import checkpoint


@dataclass(frozen=True)
class TreeShape:
    """Offset range widths, each a multiple of the previous one, and the number of file buckets."""

    range_bytes: tuple[int, ...] = (2**16, 2**24)
    shelves: int = 4096


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for ``replicas``, stored as one DataFrame per level from records to roots.

    Every level has ``replica``, ``node``, ``parent``, ``offset`` and ``digest`` columns.
    """

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    def roots(self) -> DataFrame:
        """Return ``replica`` and ``root_sha256`` for each non-empty replica."""
        return self.levels[-1].select(
            "replica", F.lower(F.hex("digest")).alias("root_sha256")
        )

    def descend(self) -> DataFrame:
        """Return all replicas' records in the smallest offset ranges where the replicas differ."""
        nodes = self.levels[-1]
        for children in reversed(self.levels[:-1]):
            mismatched = checkpoint(self._disputed(nodes))
            if mismatched.isEmpty():
                return self.levels[0].limit(0)
            nodes = semi_join(children, mismatched.toDF("parent"))
        return nodes

    def locate_damage(self) -> DataFrame:
        """Return one row for each corrupt or missing record in each replica.

        A record's reference version is the most common readable version at its offset, with ties
        going to the replica listed first. Returns ``replica``, ``file_path``, the reference
        version's ``offset``, ``length``, ``record_id`` and ``target_uri``, a ``good_replica`` to
        restore it from, and ``problem``:

        - ``altered``: the record is readable but its bytes differ;
        - ``unreadable``: corrupt bytes start at the offset (``good_replica`` is null if no replica
          has a readable record there);
        - ``missing``: nothing starts at the offset, e.g. after truncation or a shift, or inside a
          longer corrupt region.

        Corruption identical in all replicas is not reported; check the records' ``readable`` column.
        """
        records = self.descend()
        records = semi_join(records, self._disputed(records))
        votes = F.count("*").over(Window.partitionBy("node", "digest"))
        precedence = -F.array_position(F.lit(list(self.replicas)), F.col("replica"))
        detail_cols = [
            "replica",
            "file_path",
            "offset",
            "length",
            "record_id",
            "target_uri",
        ]
        version = F.struct("readable", "digest", *detail_cols)
        comparisons = (
            records.withColumn("votes", votes)
            .groupBy("node")
            .agg(
                F.max_by(version, F.struct("readable", "votes", precedence)).alias(
                    "best"
                ),
                F.map_from_entries(F.collect_list(F.struct("replica", version))).alias(
                    "held"
                ),
            )
            .withColumn("replica", F.explode(F.lit(list(self.replicas))))
            .withColumn("own", F.try_element_at("held", "replica"))
        )
        actual, reference = F.col("own"), F.col("best")
        problem = (
            F.when(~actual.readable, "unreadable")
            .when(actual.digest != reference.digest, "altered")
            .when(actual.isNull() & reference.readable, "missing")
        )
        return comparisons.select(
            "replica",
            *(reference[name].alias(name) for name in detail_cols[1:]),
            F.when(reference.readable, reference.replica).alias("good_replica"),
            problem.alias("problem"),
        ).filter(F.col("problem").isNotNull())

    def _disputed(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that are missing from a replica or whose digests differ."""
        all_match = (F.count("*") == len(self.replicas)).alias("agreed")
        return (
            nodes.groupBy("node", "digest")
            .agg(all_match)
            .filter("NOT agreed")
            .select("node")
        )


def build_trees(
    spark: SparkSession, replica_dirs: Mapping[str, str], shape: TreeShape = TreeShape()
) -> MerkleTrees:
    """Build each replica's Merkle tree in a single scan. Files are matched by relative path.

    Records of any size, including empty and duplicate ones, are identified by offset. A replica
    with no files has no nodes, and if all replicas are empty the audit reports nothing.
    """
    if not replica_dirs:
        raise ValueError("name at least one replica")
    scans = [
        hash_records(spark, path).withColumn("replica", F.lit(name))
        for name, path in replica_dirs.items()
    ]

    def range_key(width: int) -> Column:
        return F.concat_ws(" ", "file_path", F.col("offset") - F.col("offset") % width)

    bucket_key = F.pmod(F.xxhash64("file_path"), F.lit(shape.shelves)).cast("string")
    range_keys = map(range_key, shape.range_bytes)
    parent_keys = [
        *range_keys,
        F.col("file_path"),
        bucket_key,
        F.lit("root"),
        F.lit(""),
    ]
    nodes = reduce(DataFrame.union, scans).withColumn("node", range_key(1))
    levels = []
    for parent_key in parent_keys:
        levels.append(
            materialise(nodes.withColumn("parent", parent_key), "merkle-level")
        )
        nodes = _build_parent_nodes(levels[-1])
    return MerkleTrees(tuple(replica_dirs), tuple(levels))


def _build_parent_nodes(children: DataFrame) -> DataFrame:
    """Hash the node keys and digests of each parent's children, ordered by offset."""
    sorted_children = F.sort_array(F.collect_list(F.struct("offset", "node", "digest")))
    return children.groupBy("replica", F.col("parent").alias("node")).agg(
        F.min("file_path").alias("file_path"),
        F.min("offset").alias("offset"),
        F.unhex(F.sha2(F.to_json(sorted_children), 256)).alias("digest"),
    )
