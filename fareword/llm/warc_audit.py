"""Audit replicas of a WARC collection by comparing their Merkle trees.

Every stored byte belongs to one *extent*: a record or an unreadable byte range. A replica's tree
hashes the extents that start in each offset range, then progressively wider ranges up to the whole
file, then file groups, and finally the collection. Matching root hashes mean identical replicas.
Otherwise the audit traverses the trees top-down, expanding only the mismatched nodes.

Tasks open files with Arrow, which supports mounted disks, HDFS, S3 and GCS.
"""

from collections.abc import Iterator, Mapping
from itertools import islice
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareword.llm.common.tasks import (
    Batches,
    Columns,
    list_file_sizes,
    map_partitions,
    open_file,
)
from fareword.llm.common.workspace import Materializer, workspace
from fareword.llm.kernels.warc import WarcFile
from fareword.operators.joins import lookup_join
from fareword.sources.files import from_rows
from fareword.sources.folder import Folder
from fareword.sources.scratch import stage

SPLIT_BYTES = 1 << 27

# The smallest range is 2 ** 18 bytes. Fan-out is 2 ** 4 for wider ranges and 2 ** 12 for the root.
_RANGE_BITS = 18
_FAN_OUT_BITS = 4
_GROUP_BITS = 12

_EXTENTS_SCHEMA = """replica string, file string, split long, offset long, length long,
    digest string, readable boolean, record_id string, target_uri string"""

_EXTENTS_PER_BATCH = 10_000


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Find corruption across two or more named folders that should contain the same WARC files.

    Files are matched by relative path. Where replicas differ, the reference version is chosen by
    preferring readable records over unreadable bytes, then by majority vote, with ties going to the
    first replica listed. Returns one row per extent where a ``replica`` differs from the reference,
    and no rows if all replicas match:

    - ``file``, ``offset`` and ``length`` locate the correct bytes in ``repair_from``, or the
      unexpected bytes in the replica;
    - ``problem`` is ``altered``, ``missing``, ``unexpected``, or ``moved`` for an intact record
      shifted to another offset by deleted or inserted bytes;
    - ``record_id`` and ``target_uri`` identify the record, and are null if its header lacks them.

    Empty files are treated as missing, and empty folders compare equal. Records may be empty,
    duplicated or of any length. Files are read in splits of ``split_bytes``, which doesn't affect
    the result.
    """
    if len(replicas) < 2:
        raise ValueError("an audit needs at least two replicas")
    with workspace(spark, "fixity") as store:
        levels = build_merkle_trees(
            read_extents(spark, replicas, store, split_bytes), store
        )
        return stage(
            _classify_mismatches(
                find_mismatched_extents(levels, len(replicas), store),
                list(replicas),
                store,
            )
        )


def compute_root_hashes(
    spark: SparkSession, replicas: Mapping[str, str]
) -> dict[str, str | None]:
    """Return each replica's Merkle root hash, or ``None`` for an empty replica."""
    with workspace(spark, "fixity") as store:
        roots = build_merkle_trees(read_extents(spark, replicas, store), store)[-1]
        return dict.fromkeys(replicas) | dict(
            roots.select("replica", "digest").collect()
        )


def read_extents(
    spark: SparkSession,
    replicas: Mapping[str, str],
    store: Materializer,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the extents of all ``.warc`` and ``.warc.gz`` files, with their SHA-256 digests."""
    splits = _plan_splits(spark, replicas, split_bytes)
    extents = store(
        map_partitions(
            splits, lambda batches: _hash_splits(batches, split_bytes), _EXTENTS_SCHEMA
        )
    )
    if extents.where(F.col("split") > 0).isEmpty():
        return extents.drop("split")

    # A split that starts mid-record may misparse part of the payload as additional records.
    split_keys = ["replica", "file", "split"]
    file_window = Window.partitionBy("replica", "file").orderBy("split")
    previous_end = F.max("end").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    split_coverage = (
        extents.groupBy(split_keys)
        .agg(F.max(F.col("offset") + F.col("length")).alias("end"))
        .select(*split_keys, F.coalesce(previous_end, F.lit(0)).alias("covered"))
    )
    joined = lookup_join(extents, store(split_coverage), split_keys)
    return store(
        joined.where(F.col("offset") >= F.col("covered")).drop("split", "covered")
    )


def build_merkle_trees(extents: DataFrame, store: Materializer) -> list[DataFrame]:
    """Build every replica's Merkle tree and return one DataFrame per level, from leaves to roots.

    Each level has ``replica``, ``node``, ``digest`` and the ``parent`` node in the next level.
    """
    max_range_index = (extents.agg(F.max("offset")).first()[0] or 0) >> _RANGE_BITS
    height = -(-max_range_index.bit_length() // _FAN_OUT_BITS)
    group = F.col("node.group")
    file = F.col("node.file")
    span = F.col("node.span")
    root = _node_key(F.lit(0), F.lit(""), F.lit(0))
    parents = [
        *[_node_key(group, file, F.shiftright(span, _FAN_OUT_BITS))] * height,
        _node_key(group, F.lit(""), F.lit(0)),
        root,
        root,
    ]

    file_group = F.shiftrightunsigned(F.xxhash64("file"), 64 - _GROUP_BITS)
    leaf_cols = {
        "node": _node_key(file_group, F.col("file"), F.col("offset")),
        "parent": _node_key(
            file_group, F.col("file"), F.shiftright("offset", _RANGE_BITS)
        ),
    }
    levels = [extents.withColumns(leaf_cols)]
    children_json = F.to_json(F.sort_array(F.collect_list(F.struct("node", "digest"))))
    for parent in parents:
        nodes = (
            levels[-1]
            .groupBy("replica", "parent")
            .agg(F.sha2(children_json, 256).alias("digest"))
        )
        levels.append(
            store(nodes.withColumnRenamed("parent", "node")).withColumn(
                "parent", parent
            )
        )
    return levels


def find_mismatched_extents(
    levels: list[DataFrame], n_replicas: int, store: Materializer
) -> DataFrame:
    """Follow mismatched nodes top-down and return the extents in the smallest mismatched ranges."""
    is_mismatch = (F.count("*") < n_replicas) | (F.min("digest") != F.max("digest"))
    frontier = levels[-1]
    for child_level in reversed(levels[:-1]):
        compared = frontier.groupBy("node").agg(is_mismatch.alias("differs"))
        mismatched_nodes = store(
            compared.where("differs").select(F.col("node").alias("parent"))
        )
        if mismatched_nodes.isEmpty():
            return levels[0].limit(0)
        frontier = lookup_join(child_level, mismatched_nodes, ["parent"], "left_semi")
    return frontier


def _node_key(group: Column, file: Column, span: Column) -> Column:
    return F.struct(
        group.cast("int").alias("group"),
        file.alias("file"),
        span.cast("long").alias("span"),
    )


def _plan_splits(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int
) -> DataFrame:
    """Return the start offset of every file split, distributed evenly across partitions.

    Files are listed with Arrow, which doesn't skip hidden files.
    """
    uris = {replica: Folder(spark, path).uri for replica, path in replicas.items()}
    listing = (
        (replica, name, f"{uri}/{quote(name)}", size)
        for replica, uri in uris.items()
        for name, size in list_file_sizes(uri).items()
        if size and name.endswith((".warc", ".warc.gz"))
    )
    files = from_rows(
        spark, listing, "replica string, file string, uri string, size long"
    )
    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.withColumn("split", split_offsets).repartition(
        n_partitions, "uri", "split"
    )


def _hash_splits(batches: Batches, split_bytes: int) -> Iterator[Columns]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_file(split["uri"]) as file:
            start = split["split"]
            stop = min(start + split_bytes, split["size"])
            archive = WarcFile(
                file.read_at, split["size"], split["file"].endswith(".gz")
            )
            extents = archive.extents(start, stop)
            while extent_batch := list(islice(extents, _EXTENTS_PER_BATCH)):
                key_cols = (
                    [split[name]] * len(extent_batch)
                    for name in ("replica", "file", "split")
                )
                yield [*key_cols, *zip(*extent_batch)]


def _classify_mismatches(
    extents: DataFrame, replicas: list[str], store: Materializer
) -> DataFrame:
    """Choose the reference extent at each offset and classify how each replica differs from it."""
    extent = F.struct("digest", "length", "readable", "record_id", "target_uri")
    extent_by_replica = F.col("held")
    replica_names = F.lit(replicas)

    def score_replica(name: Column, index: Column) -> Column:
        candidate = F.try_element_at(extent_by_replica, name)
        votes = F.filter(
            replica_names,
            lambda other: F.try_element_at(extent_by_replica, other).eqNullSafe(
                candidate
            ),
        )
        readable_or_absent = F.coalesce(candidate["readable"], F.lit(True))
        return F.struct(
            readable_or_absent, F.size(votes), -index, name.alias("replica")
        )

    mismatches = store(
        extents.groupBy("file", "offset")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("replica", extent))).alias(
                "held"
            )
        )
        .withColumn(
            "repair_from",
            F.array_max(F.transform(replica_names, score_replica))["replica"],
        )
        .withColumn("replica", F.explode(replica_names))
        .withColumn(
            "expected", F.try_element_at(extent_by_replica, F.col("repair_from"))
        )
        .withColumn("found", F.try_element_at(extent_by_replica, F.col("replica")))
        .where(~F.col("found").eqNullSafe(F.col("expected")))
        .drop("held")
    )

    def flag_digest_matches(
        df: DataFrame, side: str, other_side: str, flag_col: str
    ) -> DataFrame:
        """Flag rows whose ``side`` digest is a mismatch's ``other_side`` in the same replica file."""
        join_keys = ["replica", "file", "digest"]
        other_digests = (
            mismatches.select("replica", "file", f"{other_side}.digest")
            .dropna()
            .distinct()
        )
        keyed = df.withColumn("digest", F.col(f"{side}.digest"))
        # All extents of a missing file share one null-digest key, so the join must handle skew.
        joined = lookup_join(
            keyed,
            store(other_digests.withColumn(flag_col, F.lit(True))),
            join_keys,
            "left",
        )
        return joined.fillna({flag_col: False}).drop("digest")

    flagged = flag_digest_matches(mismatches, "expected", "found", "moved")
    flagged = flag_digest_matches(flagged, "found", "expected", "explained")
    is_unexplained = F.col("found").isNotNull() & ~F.col("explained")
    problem = (
        F.when(F.col("moved"), "moved")
        .when(
            F.col("expected").isNotNull(),
            F.when(is_unexplained, "altered").otherwise("missing"),
        )
        .when(is_unexplained, "unexpected")
    )
    record = F.coalesce("expected", "found")
    return flagged.select(
        "replica",
        "file",
        "offset",
        record["length"].alias("length"),
        problem.alias("problem"),
        record["record_id"].alias("record_id"),
        record["target_uri"].alias("target_uri"),
        "repair_from",
    ).where(F.col("problem").isNotNull())
