"""Hash trees over a dataset: one root for all rows, and for every row a short proof that it is part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.shared import stored
from classpulse.sources.tables import read_table

#: Nodes under one parent.
FAN = 3
#: Levels of the tree that are nested into one row; a block then holds at most FAN ** LEVELS leaves.
LEVELS = 6
#: Columns that a document's hash covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_hash(*fields: Column) -> Column:
    """SHA-256 in hex of all fields; each is ``-`` if null, else its length in bytes, a colon and its value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """Root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 in hex of all hashes of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``rank`` in their ``unit`` and its size ``n``.

    Rows are sorted over all partitions. Each partition's rows of a unit then
    start where those of the partitions before it end, so no task needs a
    whole unit. Rows that are equal in all of ``order`` are spread evenly.
    """
    keys = ["unit", *[F.col(c).asc_nulls_first() for c in order], "_spread"]
    placed = stored(rows.withColumn("_spread", F.xxhash64(F.monotonically_increasing_id())).repartitionByRange(*keys)
                    .sortWithinPartitions(*keys).drop("_spread").withColumn("_at", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("_at", 33)
    parts = placed.groupBy("unit", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    starts = parts.alias("own").join(parts.select("unit", F.col("_part").alias("_other"), F.col("_rows").alias("_theirs")), "unit") \
        .groupBy("unit", "_part", "_first").agg(
            F.sum("_theirs").alias("n"), F.sum(F.when(F.col("_other") < F.col("_part"), F.col("_theirs")).otherwise(0)).alias("_before"))
    return placed.withColumn("_part", part).join(starts, ["unit", "_part"]) \
        .withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_part", "_first", "_before")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Rows (unit, n, block, node): the tree over each block of consecutive nodes (unit, n, rank, hash, own), nested.

    The digits of a node's rank, to the base FAN, are its way down the tree.
    Grouping them away one after another, the last one first, nests the
    nodes of each parent in it. All groupings follow one shuffle by block.
    """
    digits = [F.floor(F.col("rank") / FAN ** k).cast("long") % FAN for k in range(LEVELS)]
    rows = nodes.select("unit", "n", F.floor(F.col("rank") / FAN ** LEVELS).cast("long").alias("block"),
                        *[d.cast("int").alias(f"d{k}") for k, d in enumerate(digits)], F.struct("hash", "own").alias("node")) \
        .repartition("unit", "block")
    for k in range(LEVELS):
        kids = F.sort_array(F.collect_list(F.struct(F.col(f"d{k}").alias("digit"), "node")))
        rows = rows.groupBy("unit", "n", "block", *[f"d{j}" for j in range(k + 1, LEVELS)]).agg(kids.alias("kids"))
        below = F.transform("kids", lambda kid: kid["node"]["hash"])
        # Where one node is left of a whole unit, it stays as it is.
        own = F.when(F.col("n") > FAN ** k, F.sha2(F.array_join(below, ""), 256)).otherwise(below[0])
        rows = rows.withColumn("node", F.struct(own.alias("hash"), "kids")).drop("kids")
    return rows


def _unfolded(blocks: DataFrame) -> DataFrame:
    """Each node ``own`` of nested ``blocks`` with its proof: the steps within its block, then the block's own ``path``."""
    rest = [c for c in blocks.columns if c not in ("node", "path", "n", "block")]
    for k in reversed(range(LEVELS)):
        def hashes(kids: Column, keep) -> Column:
            return F.array_join(F.transform(F.filter(kids, keep), lambda kid: kid["node"]["hash"]), "")

        def step(kid: Column) -> Column:
            kids = F.col("node")["kids"]
            return F.struct(kid["node"].alias("node"), hashes(kids, lambda x: x["digit"] < kid["digit"]).alias("before"),
                            hashes(kids, lambda x: x["digit"] > kid["digit"]).alias("after"))

        blocks = blocks.select(*rest, "n", "path", F.explode_outer(F.transform(F.col("node")["kids"], step)).alias("kid"))
        longer = F.concat(F.array(F.struct("kid.before", "kid.after")), F.col("path"))
        blocks = blocks.select(*rest, "n", F.when(F.col("n") > FAN ** k, longer).otherwise(F.col("path")).alias("path"),
                               F.col("kid.node").alias("node"))
    return blocks.select(*rest, "path", F.col("node.hash").alias("hash"), "node.own")


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks over ``nodes``, blocks over the roots of those, and so on until each unit has one root."""
    layers, left = [], nodes.agg(F.max("n")).first()[0] or 1
    while not layers or left > 1:
        layers.append(stored(_blocks(nodes), "tree-blocks"))
        left = -(-left // FAN ** LEVELS)
        nodes = layers[-1].select("unit", F.ceil(F.col("n") / FAN ** LEVELS).alias("n"), F.col("block").alias("rank"),
                                  F.col("node.hash").alias("hash"), F.struct("block").alias("own"))
    return layers


def _proofs(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its proof, given the proof ``path`` and further columns of each unit's root in ``tops``.

    Leaves are never joined: a block, which nests up to FAN ** LEVELS of
    them, gets the proof of its root, and all its leaves take it over.
    """
    found = layers[-1].join(tops, "unit")
    for lower in reversed(layers[:-1]):
        above = _unfolded(found).withColumn("block", F.col("own.block")).drop("own", "hash")
        found = lower.join(above, ["unit", "block"])
    return _unfolded(found)


def manifest(leaves: DataFrame, unit: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` with the root of their unit, the root of all and the proof ``path`` that leads there.

    Rows with the same value of column ``unit`` (null is a value too) are
    leaves of one tree, in ascending ``order`` with nulls first. Every FAN
    consecutive nodes become one, until one is left: ``subroot``. Those
    of all units, null first and then by their bytes, form the tree of
    ``root``. ``path`` has a step for each level: the hashes ``before`` and
    ``after`` the own one. Rows that are equal in all of ``order`` may take each
    other's place. An empty table gives an empty manifest.
    """
    name = F.coalesce(F.concat(F.lit("+"), F.col(unit).cast("string")), F.lit(""))
    ranked = _ranked(leaves.select(name.alias("unit"), F.col(leaf).alias("hash"), F.struct(*leaves.columns).alias("own"),
                                   *[F.col(c).alias(f"_order{k}") for k, c in enumerate(order)]), [f"_order{k}" for k in range(len(order))])
    layers = _layers(ranked)
    roots = layers[-1].select(F.lit("").alias("unit"), F.col("node.hash").alias("hash"),
                              F.struct(F.col("unit").alias("name"), F.col("node.hash").alias("subroot")).alias("own"), F.col("unit").alias("name"))
    above = _layers(_ranked(roots, ["name"]))
    top = above[-1].select("unit", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.col("node.hash").alias("root"))
    tops = stored(_proofs(above, top).select(F.col("own.name").alias("unit"), "own.subroot", "root", "path"), "roots")
    return _proofs(layers, tops).select("own.*", "subroot", "root", "path")


def document_proofs(spark, root: str) -> DataFrame:
    """Manifest of all documents, and whether each one still verifies after a trial change.

    The change deletes the line breaks of the documents whose id has an even
    CRC-32. Only texts that had any then fail against the root.
    """
    docs = read_table(spark, root, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    fields = [F.col(c) for c in FIELDS]
    leaves = stored(docs.select("doc_id", "source", row_hash(*fields).alias("leaf"),
                                row_hash(*fields[:-1], F.coalesce(changed, "text")).alias("found")), "leaves")
    proofs = manifest(leaves, "source", ["doc_id", "leaf"]).withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
